"""Compressed files of token ids: written in order of document ids, read back in parallel.

A folder of token files holds

- ``frequencies``: how often each id occurs (one small table, shared by all blocks);
- ``blocks``: one row per coded block of some 260,000 tokens or one longer
  document: its file's number (``part``), its place in the file
  (``first_token``), the documents in it with their lengths, and the ids in the
  coding of ``entropy_coding``.

Spark's Parquet writer stores both, so a failed task leaves nothing behind and
the folder can lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm import entropy_coding
from tripyard.llm.corpus import read_table, saved, text_or_empty
from tripyard.llm.word_tokens import BYTE_VOCABULARY, ByteVocabulary, text_slices, vocabulary_path
from tripyard.session import new_work_dir

END_OF_TEXT = 0
BLOCK_TOKENS = entropy_coding.LANES * entropy_coding.SEGMENT_ROWS
BLOCK_COLUMNS = ["part", "first_token", "doc_ids", "lengths", "coded"]
BLOCK_SCHEMA = "part int, first_token long, doc_ids array<long>, lengths array<long>, coded binary"


def _binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per list of numbers (``starts`` counts numbers)."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def token_ids(docs: DataFrame, vocabulary: str, end: int = END_OF_TEXT) -> DataFrame:
    """doc_id and ids: the packed ids of every whole text, followed by ``end``.

    ``vocabulary`` is the path of a byte-level vocabulary of the tokenizers
    library.  Null texts count as empty.  Ids are little-endian unsigned
    integers of 16 bits if all fit, else of 32.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = ByteVocabulary(vocabulary)
        width = id_type(max(end, len(library.token_bytes)))
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = library.encode(part.column("text"))
                ids = np.insert(found.values.astype(width), found.starts[1:], end)
                starts = found.starts + np.arange(len(found.starts))
                yield pa.record_batch([part.column("doc_id"), _binaries(ids, starts)], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids binary")


def id_type(largest: int) -> str:
    return "<u2" if largest < 1 << 16 else "<u4"


def id_counts(tokens: DataFrame, width: str) -> DataFrame:
    """id and n: how often each token id occurs; counted per task before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            data = b"".join(v for v in batch.column("ids").to_pylist())
            found = np.bincount(np.frombuffer(data, width), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def frequency_table(counts: DataFrame) -> entropy_coding.FrequencyTable:
    """The shared table.  At most one row per entry of the vocabulary reaches the driver."""
    found = counts.toPandas()
    sizes = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    sizes[found["id"]] = found["n"]
    return entropy_coding.FrequencyTable(sizes)


def write_token_files(tokens: DataFrame, path: str, width: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> None:
    """Write ``tokens`` (doc_id, packed ids) to the new folder ``path``.

    Documents are laid out in ascending order of ids, null first; documents
    with one id lie in the order of their tokens' checksums.  ``tokens`` is
    read twice and should be stored.
    """
    counts = id_counts(tokens, width)
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = frequency_table(tokens.sparkSession.read.parquet(f"{path}/frequencies"))

    def block(part: int, first_token: int, docs: dict[str, list]) -> pa.RecordBatch:
        ids = np.concatenate(docs["ids"])
        row = [part, first_token, docs["doc_ids"], [len(i) for i in docs["ids"]], entropy_coding.encode(ids, table)]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], BLOCK_COLUMNS)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first_token, size = TaskContext.get().partitionId(), 0, 0
        docs: dict[str, list] = {"doc_ids": [], "ids": []}
        for batch in batches:
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                ids = np.frombuffer(packed, width)
                if size and size + len(ids) > block_tokens:
                    yield block(part, first_token, docs)
                    docs, first_token, size = {"doc_ids": [], "ids": []}, first_token + size, 0
                docs["doc_ids"].append(doc_id)
                docs["ids"].append(ids)
                size += len(ids)
        if size:
            yield block(part, first_token, docs)

    order = ["doc_id", "checksum"]
    placed = tokens.withColumn("checksum", F.crc32("ids")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.drop("checksum").mapInArrow(coded, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and ids of every document in a folder of token files.

    ``start`` counts the tokens of all documents before it; ``ids`` are packed
    as little-endian unsigned 32-bit integers.  Raises on damaged blocks.
    """
    table = frequency_table(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.groupBy("part").agg(F.sum(length).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, coded in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                places = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                ids = np.concatenate(list(entropy_coding.decode_segments(coded, table)))
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + places[:-1]), _binaries(ids, places)], ["doc_id", "start", "ids"]
                )

    # One row per file, so the broadcast is bounded by the number of files.
    placed = blocks.join(F.broadcast(starts), "part")
    first = (F.col("part_start") + F.col("first_token")).alias("start")
    return placed.select(first, "doc_ids", "lengths", "coded").mapInArrow(decoded, "doc_id long, start long, ids binary")


def write_documents(docs: DataFrame, path: str, vocabulary: str | None = None, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenise whole texts and write them as token files, each followed by the end id."""
    vocabulary = vocabulary or vocabulary_path(BYTE_VOCABULARY)
    width = id_type(len(ByteVocabulary(vocabulary).token_bytes))
    write_token_files(saved(token_ids(docs, vocabulary), "token-ids"), path, width, block_tokens)


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in token files of the whole table, with a checksum of what is read back."""
    path = new_work_dir(spark, "token-files")
    write_documents(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
