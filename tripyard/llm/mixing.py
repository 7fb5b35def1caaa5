"""Mix sources to target weights with balanced (cube-method) sampling."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import WORD, fresh_name, read_table, saved, text_or_empty

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK = 4096
LANDING = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: one row per source.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    share the total of all sizes.  A target stops at ``most`` times its
    source; the excess is shared again by weight.  That fixed point is
    min(cap, weight * level) for one common level, found by taking sources in
    the order in which the rising level fills them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    full = totals.withColumn("part", place).withColumn("weight", weight)
    full = full.withColumn("cap", F.col("source_size") * float(most)).withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fills_at", "part")
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = full.withColumn("level", (total - filled) / open_weight)
    # The first source that the level of the still open ones does not fill sets the level for all.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "part", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", level["level"]).select(
        "source", "part", "source_size", "docs", F.least("cap", F.col("weight") * F.col("common")).alias("target")
    )


def _fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: settle all but at most two chances, keeping both totals.

    Three open documents always have a direction that changes neither the sum
    of chances nor the expected words; the chances move along it, up or down
    at random so that each keeps its mean, until one reaches 0 or 1.
    """
    p = chance.astype(float).tolist()
    x = size.astype(float).tolist()
    coins = rng.random(len(p) + 1)
    held: list[int] = []
    for k in range(len(p)):
        held.append(k)
        while len(held) == 3:
            a, b, c = held
            u = (x[c] - x[b], x[a] - x[c], x[b] - x[a])
            if not any(u):
                u = (1.0, -1.0, 0.0)
            up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(held, u, strict=True) if d)
            down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(held, u, strict=True) if d)
            step = up if coins[k] * (up + down) < down else -down
            for i, d in zip(held, u, strict=True):
                p[i] += step * d
                if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                    p[i] = float(p[i] > 0.5)
            held = [i for i in held if 0 < p[i] < 1]
    return np.array(p)


def _land(p: np.ndarray, size: np.ndarray, late: np.ndarray) -> np.ndarray:
    """Landing phase: settle the few ``late`` and open documents as near to the expected words as possible."""
    left = np.union1d(np.flatnonzero((p > 0) & (p < 1)), late)
    if len(left):
        picks = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
        words = np.abs(picks @ size[left] - p[left] @ size[left])
        count = np.abs(picks.sum(axis=1) - p[left].sum())
        p[left] = picks[np.lexsort((count, words))[0]]
    return p


def _sample_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["order", "doc_id", "size"], kind="stable")
    rng = np.random.default_rng(zlib.crc32(f"{block['part'].iat[0]}/{block['block'].iat[0]}/{len(block)}".encode()))
    p, size = block["chance"].to_numpy(dtype=float).copy(), block["size"].to_numpy(dtype=float)
    last = block["blocks"].iat[0] == 1
    # A few documents, each about half as long as the one before, wait for the landing: together they close any gap.
    by_size = np.argsort(size, kind="stable")
    steps = np.searchsorted(size[by_size], size.max() / 2.0 ** np.arange(LANDING if last else 0))
    late = np.unique(by_size[np.minimum(steps, len(size) - 1)])
    flying = np.setdiff1d(np.arange(len(p)), late)
    p[flying] = _fly(p[flying], size[flying], rng)
    if last:
        p = _land(p, size, late)
    return block.assign(chance=p)[["doc_id", "size", "part", "order", "chance"]]


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MAX_REPEATS,
    block: int = BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document so that sources meet their targets.

    A document is taken target / source size times on average: the whole part
    always, the rest by cube-method sampling, which balances words and
    document counts.  Sampling runs in blocks of about ``block`` documents of
    one source; each block leaves at most two unsettled documents, which meet
    in the next round, until one block per source lands the last ones.  The
    random choices depend only on ids and sizes, so reruns agree.

    Returns doc_id, source, size (words), source_size, target and copies.
    Null and empty texts have size 0 and may be taken or not; null sources
    form one source; an empty table gives no rows.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = saved(source_targets(sizes, weights, most), "mix-targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = rows.withColumn("whole", F.floor(times)).withColumn("chance", times - F.floor(times))

    pending = rows.where("chance > 0").select("doc_id", "size", "part", "docs", F.xxhash64("doc_id").alias("order"), "chance")
    largest = targets.agg(F.max("docs")).first()[0] or 0
    settled, number = [], 0
    while True:
        # A block leaves at most two documents; blocks halve their bound so that random sizes stay near it.
        blocks = F.greatest(F.lit(1), F.ceil(F.col("docs") / block)).cast("long")
        dealt = pending.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("order", F.lit(number)), "blocks"))
        done = saved(
            dealt.groupBy("part", "block").applyInPandas(
                _sample_block, "doc_id long, size long, part int, order long, chance double"
            ),
            "mix-round",
        )
        settled.append(done.where("chance in (0, 1)"))
        if largest <= block:
            break
        left = done.where("chance > 0 and chance < 1")
        per_source = left.groupBy("part").agg(F.count("*").alias("docs"))
        pending = left.join(per_source, "part")
        largest, number = 2 * -(-largest // block), number + 1

    chosen = settled[0]
    for more in settled[1:]:
        chosen = chosen.unionByName(more)
    # Repeated ids share their chosen copies evenly by row: each row of an id is matched by its number.
    same = Window.partitionBy("doc_id", "size", "part").orderBy("chance")
    chosen = chosen.withColumn("nth", F.row_number().over(same)).select("doc_id", "size", "part", "nth", F.col("chance").alias("extra"))
    rows = rows.withColumn("nth", F.row_number().over(same))
    return rows.join(chosen, ["doc_id", "size", "part", "nth"], "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0.0))).cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` repeated as often as the mix takes each, columns unchanged; ids must be unique.

    Null texts have no words and are taken as often as the mix's chances say; an empty table stays empty.
    """
    copies = mix_sources(docs, id_col=id_col).where("copies > 0").select("doc_id", F.sequence(F.lit(1), "copies").alias("copies"))
    repeated = docs.join(copies, docs[id_col] == copies["doc_id"])
    return repeated.select(*[docs[c] for c in docs.columns], F.explode(copies["copies"]).alias(fresh_name(docs, "copy"))).select(*docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document of the table."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
