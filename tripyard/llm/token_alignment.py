"""Aligns the tokens that two vocabularies give for the same texts.

Tokens of both sides are byte ranges of one text.  An as-of join, keyed by
document, finds for each token's start the other side's token that covers it;
both directions together are all overlaps.  Where tokens of both sides end at
the same byte, a group ends.

How many documents link an id pair is counted over the whole corpus.  Each
chunk of documents keeps its distinct pairs once, with the number of its
documents that hold them; only those rows are shuffled to be counted, and the
totals return to the chunk in the same form.  So a pair that every document
holds costs one row a chunk, and no table of all pairs is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, saved, text_or_empty
from tripyard.llm.word_tokens import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    ByteVocabulary,
    PieceVocabulary,
    Ragged,
    split_words,
    text_slices,
    vocabulary_path,
)

CHUNK_BYTES = 4 << 20
ID_BITS = 24  # a pair is one number: the first id above the second one's 24 bits
CHUNK = pa.schema(
    [
        ("chunk", pa.int64()),
        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string())]))),
        ("pairs", pa.list_(pa.int64())),
        ("holders", pa.list_(pa.int32())),  # documents of the chunk that hold the pair
        ("counts", pa.binary()),  # distinct pairs of each document
        ("steps", pa.binary()),  # their places in ``pairs``, each as its distance from the one before
        ("times", pa.binary()),  # how often the document links them
    ]
)
CHUNK_SQL = (
    "chunk long, docs array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string>>, "
    "pairs array<long>, holders array<int>, counts binary, steps binary, times binary"
)


def tokens_of(texts: pa.StringArray, a: ByteVocabulary, b: PieceVocabulary) -> tuple[Ragged, Ragged]:
    """Both sides' ids of each text with a space before it; none for texts that either side does not give back."""
    spaced = pc.binary_join_element_wise("", texts, " ")
    words, places, starts = split_words(spaced)
    pieces, kept = b.encode_words(words)
    whole = np.flatnonzero(np.logical_and.reduceat(kept[places], starts[:-1]) & (pc.binary_length(texts).to_numpy() > 0))
    found = []
    for side in (a.encode(spaced), pieces.take(places).regroup(starts)):
        counts = np.zeros(len(texts), np.int64)
        counts[whole] = side.counts()[whole]
        found.append(Ragged.of(side.take(whole).values, counts))
    return found[0], found[1]


def token_frame(side: Ragged, lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, where its bytes start and end among all documents', and its number."""
    ends = np.cumsum(lengths[side.values], dtype=np.int64)
    doc = np.repeat(np.arange(len(side.starts) - 1), side.counts())
    return pd.DataFrame({"doc": doc, "start": ends - lengths[side.values], "end": ends, "token": np.arange(len(ends))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all token pairs whose byte ranges overlap."""
    of_a = pd.merge_asof(a[["doc", "start", "token"]], b[["doc", "start", "token"]], on="start", by="doc", suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b[["doc", "start", "token"]], a[["doc", "start", "token"]], on="start", by="doc", suffixes=("_b", "_a"))
    # Tokens that start together were found from both sides.
    of_b = of_b[a["start"].to_numpy()[of_b["token_a"]] != of_b["start"]]
    return tuple(np.concatenate([of_a[c].to_numpy(), of_b[c].to_numpy()]) for c in ("token_a", "token_b"))


class Speller:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, in order."""

    def __init__(self, sizes: tuple[int, int]):
        self.inner, self.last_a, self.last_b = [np.array([f"{i}{c}" for i in range(max(sizes))], object) for c in ",|;"]

    def spell(self, a: Ragged, b: Ragged, closes_a: np.ndarray, closes_b: np.ndarray) -> list[str]:
        """The groups of each document; ``closes`` marks the tokens that end one."""
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        ends_a, ends_b = np.append(0, np.flatnonzero(closes_a) + 1), np.append(0, np.flatnonzero(closes_b) + 1)
        signs = np.empty(len(a.values) + len(b.values), object)
        signs[np.arange(len(a.values)) + ends_b[group_a]] = np.where(closes_a, self.last_a[a.values], self.inner[a.values])
        signs[np.arange(len(b.values)) + ends_a[group_b + 1]] = np.where(closes_b, self.last_b[b.values], self.inner[b.values])
        ends = (a.starts + b.starts).tolist()
        spelled = signs.tolist()
        return ["".join(spelled[i:j])[:-1] for i, j in zip(ends, ends[1:])]


def align_chunk(part: pa.RecordBatch, chunk: int, a: ByteVocabulary, b: PieceVocabulary, speller: Speller, keep_groups: bool) -> pa.RecordBatch:
    """One row of ``CHUNK``: the documents of a slice and the id pairs that they link."""
    ids_a, ids_b = tokens_of(part.column("text"), a, b)
    frame_a, frame_b = token_frame(ids_a, a.lengths), token_frame(ids_b, b.lengths)
    link_a, link_b = overlaps(frame_a, frame_b)
    closes_a, closes_b = np.isin(frame_a["end"], frame_b["end"]), np.isin(frame_b["end"], frame_a["end"])
    groups = speller.spell(ids_a, ids_b, closes_a, closes_b)
    if not keep_groups:
        groups = [g and sha256(g.encode()).hexdigest() for g in groups]

    n, doc = len(part), frame_a["doc"].to_numpy()
    pairs, place = np.unique((ids_a.values[link_a].astype(np.int64) << ID_BITS) | ids_b.values[link_b], return_inverse=True)
    own, times = np.unique(doc[link_a] * max(1, len(pairs)) + place, return_counts=True)
    holder, place = np.divmod(own, max(1, len(pairs)))
    sums = [ids_a.counts(), ids_b.counts(), np.bincount(doc[closes_a], minlength=n), np.bincount(doc[link_a], minlength=n)]
    docs = pa.StructArray.from_arrays([part.column("doc_id"), *map(pa.array, sums), pa.array(groups, pa.string())], fields=list(CHUNK.field("docs").type.value_type))
    packed = [np.bincount(holder, minlength=n), np.diff(place, prepend=0), times]
    row = [
        pa.array([chunk]),
        pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), docs),
        pa.array([pairs]),
        pa.array([np.bincount(place, minlength=len(pairs)).astype(np.int32)], pa.list_(pa.int32())),
        *[pa.array([p.astype("<i4").tobytes()], pa.binary()) for p in packed],
    ]
    return pa.record_batch(row, schema=CHUNK)


def aligned_chunks(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool, chunk_bytes: int) -> DataFrame:
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteVocabulary(a_path), PieceVocabulary(b_path)
        speller = Speller((len(a.lengths), len(b.lengths)))
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text", chunk_bytes):
                yield align_chunk(part, chunk, a, b, speller, keep_groups)
                chunk += 1

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(aligned, CHUNK_SQL)


def pair_totals(chunks: DataFrame) -> DataFrame:
    """chunk and found: each of its pairs with the number of documents that link it, and whether no pair of its first id has more."""
    held = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "holders"))).toDF("chunk", "pair", "holders")
    totals = held.groupBy("pair").agg(F.sum("holders").alias("total"))
    first = F.shiftright("pair", ID_BITS).alias("first")
    best = totals.groupBy(first).agg(F.max("total").alias("highest"))
    # At most one row per entry of the first vocabulary.
    rated = totals.select("*", first).join(F.broadcast(best), "first").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    return held.drop("holders").join(rated, "pair").groupBy("chunk").agg(F.collect_list(F.struct("pair", "total", "best")).alias("found"))


def align(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None, keep_groups: bool = True, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Align a byte-level vocabulary (a) with a sentencepiece vocabulary (b) over whole texts.

    Texts are taken with a space before them, as b does by itself.  Null and
    empty texts, and texts that either side's tokens do not give back byte for
    byte, have no tokens: zeros and an empty ``groups``.  Returns per document
    doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping token pairs),
    n_best (links whose id pair is held linked by as many documents as any
    pair of the same a id), count_sum (those numbers of documents, summed over
    links) and groups (as ``Speller`` writes them, or their SHA-256 if
    ``keep_groups`` is false).  Repeated ids count as different documents.
    """
    a_path, b_path = a_path or vocabulary_path(BYTE_VOCABULARY), b_path or vocabulary_path(PIECE_VOCABULARY)
    chunks = saved(aligned_chunks(docs, a_path, b_path, keep_groups, chunk_bytes), "aligned-chunks")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                docs = batch.column("docs")[i].values
                counts, steps, times = (np.frombuffer(batch.column(c)[i].as_py(), "<i4") for c in ("counts", "steps", "times"))
                found = batch.column("found")[i].values
                sums = [np.zeros(len(docs), np.int64)] * 2
                if found is not None and len(found):
                    order = np.argsort(found.field("pair").to_numpy())
                    total, best = (found.field(c).to_numpy(zero_copy_only=False)[order] for c in ("total", "best"))
                    place, ends = np.cumsum(steps), np.cumsum(counts)
                    for k, value in enumerate((best[place] * times.astype(np.int64), total[place] * times)):
                        running = np.append(0, np.cumsum(value))
                        sums[k] = running[ends] - running[ends - counts]
                columns = [docs.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.record_batch([*columns, *map(pa.array, sums), docs.field("groups")], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    joined = chunks.drop("pairs", "holders").join(pair_totals(chunks), "chunk", "left")
    return joined.mapInArrow(weighed, ", ".join(f"{n} long" for n in names[:-1]) + ", groups string")


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both public vocabularies aligned over the document table."""
    return align(read_table(spark, tables_dir, "documents"), keep_groups=False).withColumnRenamed("groups", "groups_sha256")
