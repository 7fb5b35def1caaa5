"""From raw documents to token ids, in stages that each write their result.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents, so a run
holds one stage at a time and a lost executor costs only part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import byte_bpe, exact_dedup, jaccard_join, language, mixing
from tripyard.llm.corpus import read_table, saved, text_or_empty


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that the mix takes, ready for training."""
    return docs.select("doc_id", "source", byte_bpe.encode(text_or_empty(), byte_bpe.read_vocabulary()).alias("ids"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
