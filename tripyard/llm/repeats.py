"""Find windows of symbols (bytes or words) that occur more than once in a corpus.

Counting every window would move several times the corpus.  Instead each
window is filed under its anchor: of the shorter strings inside it, the one
with the smallest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share one, so a *run* of windows travels as a single row.  An
anchor that occurs once clears its whole run; equal runs are repeats as a
whole; only runs that share an anchor but differ need a closer look.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import saved, text_or_empty

BLOCK = 1 << 21
BUFFERED_RUNS = 1 << 20
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(2 * BLOCK, _BASE, np.uint64), dtype=np.uint64)
_INVERSES = np.cumprod(np.full(2 * BLOCK, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWERS[: len(codes)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the strings from start to end, whatever their position."""
    return _mix((sums[end] - sums[start]) * _INVERSES[start])


def _digest(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def byte_codes(text: bytes) -> np.ndarray:
    """One code for each byte."""
    return _BYTE_CODES[np.frombuffer(text, np.uint8)]


def word_codes(text: bytes) -> np.ndarray:
    """One hash for each word, words being separated by ASCII white space."""
    if len(text) < 2 * BLOCK:
        edge = np.diff(np.concatenate(([True], _IS_SPACE[np.frombuffer(text, np.uint8)], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        found = _hashes(_prefix_sums(byte_codes(text)), starts, ends)
        # Some long strings have equal Rabin-Karp hashes modulo 2^64 for any base.
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            found[i] = _digest(text[starts[i] : ends[i]])
        return found
    halves = text[:BLOCK].rsplit(None, 1), text[BLOCK:]
    if len(halves[0]) == 2 and halves[0][0]:
        cut = len(halves[0][0])
        return np.concatenate([word_codes(text[:cut]), word_codes(text[cut:])])
    words = text.split(None, 1)
    if len(words) < 2 and len(text.strip()) == len(text):
        return np.frombuffer(hashlib.sha256(text).digest()[:8], np.uint64)
    return np.concatenate([word_codes(w) for w in words]) if words else np.zeros(0, np.uint64)


def _runs(codes: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: start, number, place and hash of the anchor, hash of the whole run.

    ``first`` marks the symbols where a document starts; no run crosses one.
    """
    sums = _prefix_sums(codes)
    at = np.arange(len(codes) - anchor + 1)
    grams = _hashes(sums, at, at + anchor)
    # The low bits hold the position, so the minimum names the leftmost of equal grams.
    low = np.uint64(23)
    least = (grams >> low << low) | at.astype(np.uint64)
    width, span = window - anchor + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
    documents = np.cumsum(first)
    whole = documents[: len(anchors)] == documents[window - 1 :]
    change = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1]) | first[1 : len(anchors)]))
    start = np.flatnonzero(change)
    number = np.diff(np.append(start, len(anchors)))
    start, number = start[whole[start]], number[whole[start]]
    return start, number, anchors[start] - start, grams[anchors[start]], _hashes(sums, start, start + number + window - 1)


def _text_runs(ids: list[int], texts: list[bytes], to_codes: Callable, window: int, anchor: int) -> Iterator[pd.DataFrame]:
    """Runs of several documents, worked on in blocks of bounded size."""
    pieces, size = [], 0

    def block() -> pd.DataFrame:
        codes = np.concatenate([p[2] for p in pieces])
        lengths = np.array([len(p[2]) for p in pieces])
        begins = np.cumsum(lengths) - lengths
        first = np.zeros(len(codes), bool)
        first[begins] = True
        start, number, places, anchors, contents = _runs(codes, first, window, anchor)
        own = np.searchsorted(begins, start, side="right") - 1
        return pd.DataFrame(
            {
                "doc_id": np.array([p[0] for p in pieces])[own],
                "start": start - begins[own] + np.array([p[1] for p in pieces])[own],
                "number": number,
                "anchor_at": places,
                "anchor": anchors.view(np.int64),
                "content": contents.view(np.int64),
            }
        )

    for doc_id, text in zip(ids, texts, strict=True):
        codes = to_codes(text)
        # Long documents go in pieces that overlap by a window less one symbol.
        for at in range(0, len(codes) - window + 1, BLOCK):
            piece = codes[at : at + BLOCK + window - 1]
            if size + len(piece) > BLOCK and pieces:
                yield block()
                pieces, size = [], 0
            pieces.append((doc_id, at, piece))
            size += len(piece)
    if pieces:
        yield block()


def _combine(runs: pd.DataFrame) -> pd.DataFrame:
    """Keep one row for equal runs met in one task, with their number.

    The others come out as settled repeats: they get copies = 0 and a key of
    their own, so that a common run does not meet in one task later.
    """
    runs = runs.sort_values(["anchor", "content", "doc_id", "start"], kind="stable", ignore_index=True)
    again = (runs["anchor"].diff().eq(0) & runs["content"].diff().eq(0)).to_numpy()
    leaders = np.flatnonzero(~again)
    copies = np.zeros(len(runs), np.int64)
    copies[leaders] = np.diff(np.append(leaders, len(runs)))
    spread = _mix(runs["doc_id"].to_numpy().view(np.uint64) * np.uint64(_BASE) + runs["start"].to_numpy().astype(np.uint64))
    return runs.assign(copies=copies, anchor=np.where(again, spread.view(np.int64), runs["anchor"]))


def repeated_runs(
    docs: DataFrame, to_codes: Callable[[bytes], np.ndarray], window: int, anchor: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Runs of windows that may repeat, saved: one row per run.

    nth is the run's place among equal runs by (doc_id, start), where 0 marks a
    later copy found early; copies counts the equal runs; contents counts the
    different runs with the same anchor.  Windows of a run with copies = 1 and
    contents = 1 occur nowhere else, so such runs are left out.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            for runs in _text_runs(batch["doc_id"].tolist(), [t.encode() for t in batch["text"]], to_codes, window, anchor):
                held.append(runs)
                rows += len(runs)
                if rows > BUFFERED_RUNS:
                    yield _combine(pd.concat(held))
                    held, rows = [], 0
        if held:
            yield _combine(pd.concat(held))

    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    runs = rows.mapInPandas(find, "doc_id long, start long, number int, anchor_at int, anchor long, content long, copies int")
    same_anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "content")
    in_order = same.orderBy("doc_id", "start")
    ranked = (
        runs.withColumn("nth", F.when(F.col("copies") > 0, F.row_number().over(in_order)).otherwise(0))
        .withColumn("copies", F.when(F.col("copies") > 0, F.sum("copies").over(same)).otherwise(2))
        .withColumn("contents", F.sum(F.when(F.col("nth") == 1, 1).otherwise(0)).over(same_anchor))
    )
    found = ranked.where("copies > 1 or contents > 1").select("doc_id", "start", "number", "anchor_at", "anchor", "nth", "copies", "contents")
    return saved(found, "runs")


def _window_hashes(codes: np.ndarray, starts: np.ndarray, numbers: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of every window in the runs of one document."""
    if len(codes) >= 2 * BLOCK and len(starts) > 1:
        parts = [_window_hashes(codes[s : s + n + window - 1], np.zeros(1, int), np.array([n]), window) for s, n in zip(starts, numbers, strict=True)]
        return np.concatenate([s + p[0] for s, p in zip(starts, parts, strict=True)]), np.concatenate([p[1] for p in parts])
    at = np.arange(numbers.sum()) + np.repeat(starts - (np.cumsum(numbers) - numbers), numbers)
    return at, _hashes(_prefix_sums(codes), at, at + window).view(np.int64)


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """doc_id and text of the documents that have runs, with the runs' columns as arrays."""
    names = [c for c in runs.columns if c != "doc_id"]
    own = runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("runs"))
    return docs.join(own, "doc_id").select("doc_id", "text", *[F.col(f"runs.{c}").alias(c) for c in names])


def single_windows(docs: DataFrame, runs: DataFrame, to_codes: Callable[[bytes], np.ndarray], window: int) -> DataFrame:
    """The hash of every single window in ``runs``, saved: doc_id, start and hash."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch.iloc[i : i + 1000] for i in range(0, len(batch), 1000)):
                found = [
                    _window_hashes(to_codes(text.encode()), np.asarray(starts), np.asarray(numbers), window)
                    for text, starts, numbers in zip(rows["text"], rows["start"], rows["number"], strict=True)
                ]
                if found:
                    yield pd.DataFrame(
                        {
                            "doc_id": np.repeat(rows["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                            "start": np.concatenate([f[0] for f in found]),
                            "hash": np.concatenate([f[1] for f in found]),
                        }
                    )

    chosen = with_runs(docs, runs.select("doc_id", "start", "number"))
    return saved(chosen.mapInPandas(hashes, "doc_id long, start long, hash long"), "windows")


def covered(starts: np.ndarray | None, ends: np.ndarray | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any of the spans."""
    depth = np.zeros(length + 1, np.int64)
    if starts is not None:
        np.add.at(depth, np.asarray(starts), 1)
        np.add.at(depth, np.asarray(ends), -1)
    return np.cumsum(depth[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with arrays of the starts and ends of its spans; null where it has none."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(own, "doc_id", "left").select("doc_id", "text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end"))
