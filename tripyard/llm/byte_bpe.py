"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, text_or_empty
from tripyard.llm.word_tokens import text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern: merges never cross its matches.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 1_000_000
CACHED_CHARS = 100
SLICE_BYTES = 2 << 20


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The bytes of every token, in order of ids (which are the merge ranks).

    ``path`` defaults to the 50k byte vocabulary in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: join neighbours, lowest rank first, until none can be joined.

    Candidate joins wait in a heap, so a word of n bytes takes n log n steps.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # end[i]: where the piece that starts at i ends; 0 once it was joined to its left
    before = list(range(-1, n))  # before[i]: where the piece that ends at i starts
    joins: list[tuple[int, int, int, int]] = []

    def offer(left: int, middle: int, right: int) -> None:
        rank = ranks.get(word[left:right])
        if rank is not None:
            heapq.heappush(joins, (rank, left, middle, right))

    for i in range(n - 1):
        offer(i, i + 1, i + 2)
    while joins:
        _, left, middle, right = heapq.heappop(joins)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle], before[right] = right, 0, left
        if left:
            offer(before[left], left, right)
        if right < n:
            offer(left, right, end[right])
    return [ranks[word[i : end[i]]] for i in range(n) if end[i]]


class _Words(dict):
    """Packed ids of the distinct words seen so far; forgets all when full."""

    def __init__(self, vocabulary: list[bytes]):
        self.ranks = {token: i for i, token in enumerate(vocabulary)}

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def encode_slices(texts: pa.Array, words: _Words) -> Iterator[pa.Array]:
    """Packed ids of a batch of texts, in parts with texts of ``SLICE_BYTES`` or a single one.

    Words as Python objects take several times the memory of their text, so only a part's are made at a time.
    """
    pattern = regex.compile(SPLIT)
    for part in text_slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
        found = (None if t is None else b"".join([words[w] for w in pattern.findall(t)]) for t in part.column("text").to_pylist())
        yield pa.array(found, pa.binary())


def encode(text: Column, vocabulary: list[bytes]) -> Column:
    """Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

    A task merges each distinct word once.  Null gives null, empty text no ids.
    """

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(vocabulary)
        for batch in batches:
            yield from encode_slices(batch, words)

    return packed(text)


def decode(ids: Column, vocabulary: list[bytes]) -> Column:
    """The bytes that packed token ids stand for.  Null gives null."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [None if b is None else b"".join([vocabulary[i] for i in np.frombuffer(b, "<u4").tolist()]) for b in batch], dtype=object
            )

    return joined(ids)


def tokenize(docs: DataFrame, vocabulary: list[bytes] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (packed) and decoded (bytes) of every whole text; null counts as empty."""
    vocabulary = vocabulary or read_vocabulary()
    coded = docs.select(F.col(id_col).alias("doc_id"), encode(text_or_empty(text_col), vocabulary).alias("ids"))
    return coded.withColumn("decoded", decode(F.col("ids"), vocabulary))


def token_digests(docs: DataFrame, vocabulary: list[bytes] | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the decoded bytes."""
    return tokenize(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the table."""
    return token_digests(read_table(spark, tables_dir, "documents"))
