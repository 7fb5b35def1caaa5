"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import new_work_dir

# White space and words as every operator here understands them: ASCII only.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    Used where a result feeds several later steps: it cuts the lineage, is
    computed once, and survives lost executors.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may be in ``ids`` (one column), and those whose id surely is not.

    Hashes of the ids are marked in bitmaps, so large rows need not be
    shuffled just to find the few that a join keeps.  The bitmaps take four bytes
    an id and never more than 64 MB; beyond that more rows count as likely.
    """
    slots = 1 << min(29, max(15, (32 * ids.count()).bit_length()))

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(slots))

    marked = ids.select(slot(F.col(ids.columns[0])).alias("slot"))
    bits = marked.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    own = slot(rows[id_col])
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(own) == bits["bucket"], "left")
    position = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(bits["bits"], F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = F.coalesce((byte / F.pow(F.lit(2), position % 8)).cast("int") % 2 == 1, F.lit(False))
    kept = [rows[c] for c in rows.columns]
    return joined.where(likely).select(*kept), joined.where(~likely).select(*kept)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
