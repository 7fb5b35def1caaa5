"""A Merkle manifest of a document table: one digest for everything, a proof for every row.

The leaves of each source are cut into runs of 16, whose digests are cut into
runs again until one is left, the source's subroot; the subroots make up a
last tree in the same way.  A task holds one aligned block of 4,096 leaves,
which is three levels; the tops of the blocks are the leaves of the next,
much smaller trees, built by the same distributed step.

The tree is persistent: a changed leaf makes a new version that copies only
the nodes between it and the root and shares all others.  The copies inside
its block are made where the block lies; the siblings further up come to the
block in one row, so a version is continued there and never meets all other
versions in one task.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before string, after string>>"


@dataclasses.dataclass(frozen=True)
class Shape:
    """How many nodes make a run, and how many levels one task builds."""

    fanout: int = 16
    levels: int = 3

    @property
    def block(self) -> int:
        return self.fanout**self.levels


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text; a null as a hyphen."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: 0, 1, 2 ... inside each ``tree`` by ``order``, without a whole tree in one task."""
    placed = saved(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "placed")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("part", "tree", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order))
    return placed.join(starts, ["part", "tree"]).withColumn("place", F.col("start") + inside - 1).drop("part", "start")


def blocks_of(nodes: DataFrame, shape: Shape) -> DataFrame:
    """Nodes (tree, place, leaf and more) as one row per aligned block: tree, block, whole, nodes in order.

    ``whole`` says that the tree has no other block, so it ends inside this one.
    """
    payload = [c for c in nodes.columns if c not in ("tree", "place")]
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / shape.block).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *payload))).alias("nodes")
    )
    last = blocks.groupBy("tree").agg((F.max("block") == 0).alias("whole"))
    return saved(blocks.join(last, "tree"), "merkle-blocks")


def grow(leaves: list[str], whole: bool, shape: Shape) -> list[list[str]]:
    """The levels of a block from its leaves to its top."""
    levels = [leaves]
    while len(levels[-1]) > 1 if whole else len(levels) <= shape.levels:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[i : i + shape.fanout])) for i in range(0, len(nodes), shape.fanout)])
    return levels


def siblings(levels: list[list[str]], place: int, fanout: int) -> list[tuple[str, str]]:
    """Level by level, the joined digests before and after a leaf's ancestor in its run."""
    found = []
    for nodes in levels[:-1]:
        first = place - place % fanout
        found.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + fanout])))
        place //= fanout
    return found


def copied_path(leaf: str, around: list[tuple[str, str]]) -> list[str]:
    """The nodes of a new version, from its changed leaf to its root; all others are shared."""
    path = [leaf]
    for before, after in around:
        path.append(digest(before + path[-1] + after))
    return path


def tops(blocks: DataFrame, shape: Shape) -> DataFrame:
    """The top digest of each block, as a node of the next tree."""

    def topped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("leaves").to_pylist(), batch.column("whole").to_pylist(), strict=True)
            found = [grow(leaves, whole, shape)[-1][0] for leaves, whole in rows]
            yield pa.record_batch([batch.column("tree"), batch.column("block"), pa.array(found, pa.string())], ["tree", "place", "leaf"])

    return blocks.select("tree", "block", "whole", F.col("nodes.leaf").alias("leaves")).mapInArrow(
        topped, "tree string, place long, leaf string"
    )


def paths_to_top(nodes: DataFrame, shape: Shape) -> DataFrame:
    """tree, place, around (the siblings on the way up) and top, the digest of the whole tree."""
    blocks = blocks_of(nodes, shape)
    if blocks.where(~F.col("whole")).isEmpty():
        above = blocks.select("tree", "block", F.lit(None).cast(SIBLINGS).alias("above"), F.lit(None).cast("string").alias("top"))
    else:
        upper = paths_to_top(tops(blocks, shape), shape)
        above = upper.select("tree", F.col("place").alias("block"), F.col("around").alias("above"), "top")

    def climbed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = grow(row["leaves"], row["whole"], shape)
                higher = [(s["before"], s["after"]) for s in row["above"] or []]
                around = [
                    [{"before": b, "after": a} for b, a in siblings(levels, i, shape.fanout) + higher] for i in range(len(row["leaves"]))
                ]
                places = [row["block"] * shape.block + i for i in range(len(around))]
                columns = [[row["tree"]] * len(around), places, around, [row["top"] or levels[-1][0]] * len(around)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tree", "place", "around", "top"])

    types = [pa.string(), pa.int64(), pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])), pa.string()]
    joined = blocks.join(above, ["tree", "block"]).select("tree", "block", "whole", F.col("nodes.leaf").alias("leaves"), "above", "top")
    return joined.mapInArrow(climbed, f"tree string, place long, around {SIBLINGS}, top string")


def manifest(rows: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """Prove every row of a table and build the version that each changed row makes.

    ``rows`` has doc_id, source, leaf (the digest on record) and claimed (the
    digest of the row as it is found now).  Leaves ascend by doc_id (null
    first, ties by leaf), sources by their UTF-8 bytes (null first).  Returns
    doc_id, leaf, subroot, root, siblings_sha256 (digest of all siblings from the
    leaf's run up to the root), copied (digests of the nodes that the claimed
    row's version copies, root last; null where the row is unchanged),
    folded_root (the root of that version) and verified (whether it is the
    table's root).  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts like the source, null first
    leaves = numbered(rows.select(tree.alias("tree"), "doc_id", "leaf", "claimed"), ["doc_id", "leaf", "claimed"])
    blocks = blocks_of(leaves, shape)
    in_source = saved(paths_to_top(tops(blocks, shape), shape), "merkle-sources")
    subroots = in_source.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"))
    ranked = saved(numbered(subroots, ["key"]), "merkle-subroots")
    in_root = paths_to_top(ranked.drop("key"), shape).join(ranked.select("place", "key"), "place")
    above = in_source.join(in_root.select(F.col("key").alias("tree"), F.col("around").alias("higher"), F.col("top").alias("root")), "tree")
    above = above.select(
        "tree", F.col("place").alias("block"), F.concat("around", "higher").alias("above"), F.col("top").alias("subroot"), "root"
    )

    def proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = grow([n["leaf"] for n in row["nodes"]], row["whole"], shape)
                higher = [(s["before"], s["after"]) for s in row["above"]]
                found = []
                for i, node in enumerate(row["nodes"]):
                    around = siblings(levels, i, shape.fanout) + higher
                    copied = copied_path(node["claimed"], around) if node["claimed"] != node["leaf"] else None
                    folded = copied[-1] if copied else row["root"]
                    proof = digest("".join([s for pair in around for s in pair]))
                    found.append((node["doc_id"], node["leaf"], row["subroot"], row["root"], proof, copied, folded, folded == row["root"]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    names = ["doc_id", "leaf", "subroot", "root", "siblings_sha256", "copied", "folded_root", "verified"]
    types = [pa.int64(), *[pa.string()] * 4, pa.list_(pa.string()), pa.string(), pa.bool_()]
    return blocks.join(above, ["tree", "block"]).mapInArrow(
        proved,
        "doc_id long, leaf string, subroot string, root string, siblings_sha256 string, copied array<string>, "
        "folded_root string, verified boolean",
    )


def tampered_text(every: int = 5) -> Column:
    """The text in lower case (A to Z only) in about one of ``every`` documents, chosen by a checksum of the id."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0
    return F.when(chosen, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the document table, held against a copy in which some texts were changed."""
    docs = read_table(spark, tables_dir, "documents")
    kept = [F.col(c) for c in FIELDS]
    rows = docs.select("doc_id", "source", leaf_digest(kept).alias("leaf"), leaf_digest([*kept[:-1], tampered_text()]).alias("claimed"))
    return manifest(rows).select(
        "doc_id", "leaf", "subroot", "root", F.col("siblings_sha256").alias("proof_sha256"), "folded_root", "verified", "copied"
    )
