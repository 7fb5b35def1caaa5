"""Running totals over ordered rows without putting a whole group in one task.

A running sum (or max) over all lines of an upload ordered by line number is
a window over the whole upload, which would hold a multi-gigabyte file in
one task.  Instead rows are cut into fixed segments of the order column:

1. totals per (group, segment) — a partial aggregate, one row per segment;
2. the total of all earlier segments — a window over segment totals only;
3. the running value inside each segment — a window partitioned by
   (group, segment), so no task sees more than one segment of one group.

The result is exact: adding the earlier segments' total to the in-segment
running value gives the same running total as one window over the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.parsing import int_div

SEGMENT = 1_000_000


def running_total(
    df: DataFrame,
    group: list[str],
    order: str,
    value: Column | str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    segment: int = SEGMENT,
) -> DataFrame:
    """Add ``out``: the running ``how`` ("sum" or "max") of ``value`` by ``order``.

    ``order`` must be a whole-number column; ``inclusive`` decides whether the
    current row counts.  Rows before the first one get 0 (sum) or NULL (max).
    """
    agg = F.sum if how == "sum" else F.max
    v = F.col(value) if isinstance(value, str) else value
    seg = int_div(F.col(order), F.lit(segment))
    tagged = df.withColumn("_seg", seg).withColumn("_v", v)

    per_seg = tagged.groupBy(*group, "_seg").agg(agg("_v").alias("_seg_v"))
    earlier = Window.partitionBy(*group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_seg.withColumn("_before", agg("_seg_v").over(earlier)).drop("_seg_v")

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*group, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    # The prefix table has one row per segment; adaptive execution broadcasts it.
    joined = tagged.join(prefix, [*group, "_seg"])
    inside = agg("_v").over(within)
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(inside, F.lit(0))
    else:
        total = F.greatest(F.col("_before"), inside)
    return joined.withColumn(out, total).drop("_seg", "_v", "_before")
