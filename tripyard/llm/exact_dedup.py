"""Exact duplicates by progressive refinement: length, prefix, full digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.corpus import SPACES, read_table, saved, text_or_empty

PREFIX_CHARS = 64


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = PREFIX_CHARS) -> DataFrame:
    """Group documents whose texts are equal once white space is evened out.

    Each run of ASCII white space counts as one space and null as empty.
    Groups are refined in steps, and a row leaves as soon as it is alone:
    first by text length, then by a hash of the first ``prefix`` characters;
    only groups that survive both compare full SHA-256 digests.  The digest is
    taken while the text is read for its length, because reading or moving
    the text a second time would cost more than hashing it.  All grouping is
    by counts, so a group of any size never meets in one task.

    Returns one row per document: doc_id, keep_id (smallest id of its group),
    group_size, kept and text_sha256.  Rows with the same id and text count
    separately in group_size and are all marked kept if theirs is the
    smallest id.  Other columns are ignored.
    """
    even = F.regexp_replace(text_or_empty(text_col), SPACES, " ")
    keys = saved(
        docs.select(F.col(id_col).alias("doc_id"), even.alias("even")).select(
            "doc_id",
            F.length("even").alias("length"),
            F.xxhash64(F.substring("even", 1, prefix)).alias("prefix"),
            F.sha2("even", 256).alias("text_sha256"),
        ),
        "exact-keys",
    )

    def shared(rows: DataFrame, *by: str) -> DataFrame:
        repeated = rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        return rows.join(repeated, list(by), "left_semi")

    alike = shared(shared(keys, "length"), "length", "prefix")
    groups = (
        alike.groupBy("length", "prefix", "text_sha256")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return keys.join(groups, ["length", "prefix", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("first_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept.distinct(), F.col(id_col) == F.col("_kept_id"), "left_semi")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table with the one that stays for its text."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
