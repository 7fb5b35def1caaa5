"""Substring dedup: remove word windows that occur more than once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import repeats
from tripyard.llm.corpus import read_table, text_or_empty

WINDOW = 35
ANCHOR = 10


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Spans of words covered by windows that occur anywhere else: doc_id, start, end.

    Rabin-Karp hashes stand for the windows.  Runs of equal windows count as
    one row; where runs only partly agree, every window is counted by itself.
    Overlapping spans are not yet merged.
    """
    runs = repeats.repeated_runs(docs, repeats.word_codes, window, anchor)
    whole = runs.where("copies > 1").select("doc_id", "start", (F.col("start") + F.col("number") - 1 + window).alias("end"))
    # One of each kind of run stands for all: the others are repeats as a whole.
    windows = repeats.single_windows(docs, runs.where("nth = 1 and contents > 1"), repeats.word_codes, window)
    counted = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    partly = windows.join(counted, "hash", "left_semi").select("doc_id", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(partly)


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a repeated window out of the texts.

    Returns doc_id, n_words, n_removed and kept_text (the other words, joined
    by one space).  All occurrences of a repeated window go, also within one
    document; windows are judged on the input.  Null counts as empty, texts
    shorter than a window lose nothing, and ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts, ends in batch.itertuples(index=False):
                words = text.encode().split()
                gone = repeats.covered(starts, ends, len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                out.append((doc_id, len(words), int(gone.sum()), kept.decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    spans = repeated_spans(texts, window)
    return repeats.with_spans(texts, spans).mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document of the table once repeated windows are gone."""
    cut = remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
