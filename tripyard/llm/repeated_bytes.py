"""Suffix-array dedup: remove byte strings that already occurred earlier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import repeats
from tripyard.llm.corpus import read_table, text_or_empty
from tripyard.llm.suffix_arrays import suffix_array

WINDOW = 100
ANCHOR = 32
# Suffixes start at every fourth byte, counted from the anchor that equal strings share.
UNIT = 4
SORTED_REGIONS = 5_000
# Different surroundings of one anchor that are sorted in one task; more are compared string by string.
CROWD = 20_000


def later_strings(regions: pd.DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """Spans of ``regions`` whose ``window``-byte strings also start earlier.

    A region is a stretch of one document: doc_id, start, number (of strings
    that begin in it), anchor_at and piece (its bytes).  One suffix array over
    all regions brings strings with the same beginning together; the bytes
    outside whole units are compared after that.
    """
    units = (window - UNIT + 1) // UNIT
    pieces = regions["piece"].tolist()
    phase = regions["anchor_at"].to_numpy() % UNIT
    full = (np.array([len(p) for p in pieces]) - phase) // UNIT
    data = np.frombuffer(b"".join(pieces) + bytes(window), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    offset = np.cumsum(lengths) - lengths
    # One symbol a unit, and a 0 byte string's worth of separator after each region.
    region = np.repeat(np.arange(len(pieces)), full + 1)
    nth = np.arange(len(region)) - np.repeat(np.cumsum(full + 1) - full - 1, full + 1)
    at = offset[region] + phase[region] + UNIT * nth
    words = sum(data[at + k].astype(np.int64) << (8 * (UNIT - 1 - k)) for k in range(UNIT)) + 1
    words[nth == full[region]] = 0
    symbols = np.unique(words, return_inverse=True)[1] + 1

    order = suffix_array(symbols)
    room = full[region] - nth >= units
    padded = np.append(symbols, np.zeros(units, symbols.dtype))
    same = room[order[1:]] & room[order[:-1]]
    for k in range(units):
        still = np.flatnonzero(same)
        same[still] = padded[order[still] + k] == padded[order[still + 1] + k]
    cluster = np.cumsum(np.append(True, ~same))
    shared = np.append(same, False) | np.append(False, same)
    suffix, cluster = order[shared], cluster[shared]

    found = []
    rest = window - UNIT * units
    for ahead in range(UNIT):
        own = region[suffix]
        begin = phase[own] + UNIT * nth[suffix] - ahead
        ok = (begin >= 0) & (begin < regions["number"].to_numpy()[own])
        own, begin = own[ok], begin[ok]
        edge = np.zeros(len(own), np.int64)
        for k in range(rest):
            byte = k if k < ahead else k + UNIT * units
            edge = edge << 8 | data[offset[own] + begin + byte]
        found.append(
            pd.DataFrame(
                {
                    "ahead": ahead,
                    "cluster": cluster[ok],
                    "edge": edge,
                    "doc_id": regions["doc_id"].to_numpy()[own],
                    "start": regions["start"].to_numpy()[own] + begin,
                }
            )
        )
    strings = pd.concat(found).sort_values(["ahead", "cluster", "edge", "doc_id", "start"], ignore_index=True)
    later = strings[strings.duplicated(["ahead", "cluster", "edge"])].sort_values(["doc_id", "start"])[["doc_id", "start"]]
    breaks = ((later["doc_id"].diff() != 0) | (later["start"].diff() != 1)).cumsum()
    spans = later.groupby(breaks).agg(doc_id=("doc_id", "first"), start=("start", "first"), end=("start", "last"))
    return spans.assign(end=spans["end"] + window)


def _sort_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over regions that arrive ordered by anchor, never splitting an anchor."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SORTED_REGIONS:
            regions = pd.concat(held, ignore_index=True)
            last = regions["anchor"].to_numpy() == regions["anchor"].iat[-1]
            whole = regions[~last].reset_index(drop=True)
            edges = np.flatnonzero(np.append(True, whole["anchor"].diff().to_numpy()[1:] != 0)) if len(whole) else []
            begin = 0
            for edge in [*edges, len(whole)]:
                if edge - begin >= SORTED_REGIONS or (edge == len(whole) and edge > begin):
                    yield later_strings(whole.iloc[begin:edge].reset_index(drop=True))
                    begin = edge
            held, rows = [regions[last]], int(last.sum())
    if rows:
        yield later_strings(pd.concat(held, ignore_index=True))


def _cut_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows in (batch.iloc[i : i + 1000] for i in range(0, len(batch), 1000)):
            out = []
            for doc_id, text, *columns in rows.itertuples(index=False):
                data = text.encode()
                for start, number, anchor_at, anchor in zip(*columns, strict=True):
                    out.append((anchor, doc_id, start, number, anchor_at, data[start : start + number + WINDOW - 1]))
            yield pd.DataFrame(out, columns=["anchor", "doc_id", "start", "number", "anchor_at", "piece"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans covered by strings that also start earlier: doc_id, start, end.

    Equal runs of strings collapse first and only their first occurrence goes
    on.  Where an anchor has different surroundings, suffix arrays tell which
    strings of them are the same.
    """
    runs = repeats.repeated_runs(docs, repeats.byte_codes, WINDOW, ANCHOR)
    copies = runs.where("nth != 1").select("doc_id", "start", (F.col("start") + F.col("number") - 1 + WINDOW).alias("end"))
    unlike = runs.where("nth = 1 and contents > 1")

    regions = repeats.with_runs(docs, unlike.where(F.col("contents") <= CROWD).select("doc_id", "start", "number", "anchor_at", "anchor"))
    pieces = regions.mapInPandas(_cut_regions, "anchor long, doc_id long, start long, number int, anchor_at int, piece binary")
    sorted_ = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_sort_regions, "doc_id long, start long, end long")

    strings = repeats.single_windows(docs, unlike.where(F.col("contents") > CROWD), repeats.byte_codes, WINDOW)
    first = strings.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = strings.join(first, "hash").where(F.struct("doc_id", "start") != F.col("first"))
    return copies.unionByName(sorted_).unionByName(crowded.select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte out that lies in a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one; strings are judged on the input and do not cross documents.  Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and
    kept (the other bytes, which may begin inside a character).  Null counts
    as empty, shorter texts lose nothing, and ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in batch.itertuples(index=False):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = repeats.covered(starts, ends, len(data))
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return repeats.with_spans(texts, repeated_spans(texts)).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document of the table once earlier strings are gone."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
