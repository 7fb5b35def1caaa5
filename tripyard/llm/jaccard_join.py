"""Near-duplicate documents: a Jaccard similarity join with parity sketches."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.corpus import read_table, saved, split_by_ids, text_or_empty
from tripyard.llm.repeats import word_codes

WORDS = 5
# Similarity as a whole-number percentage, so that the threshold is met exactly.
PERCENT = 80
# Parts beyond what the pigeonhole principle needs; they make up for parts with under THIN shingles.
SPARE_PARTS = 4
THIN = 3
COMPARED_SETS = 2_000
COMPARED_SKETCHES = 10_000
SKETCH_WORDS = 128
# A document speaks for those within this part of the allowed difference.
COVER = 8
# Kinds of rows beside the parts of sketches, whose kind is a size band.
DOCUMENT, EQUAL, CLOSE = -1, -2, -3


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, in lower case (ASCII letters).

    A text with fewer words is one shingle; without words there is none.
    """
    codes = word_codes(text.encode().lower())
    if not len(codes):
        return codes
    number = max(1, len(codes) - words + 1)
    mixed = np.full(number, min(words, len(codes)), np.uint64)
    for k in range(min(words, len(codes))):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + number])
    return np.unique(mixed)


def size_bands(percent: int) -> list[int]:
    """Lower ends of size bands: sets that can be similar are in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, -(-ends[-1] * 100 // percent)))
    return ends


def sketch_keys(tokens: np.ndarray, bands: list[int], percent: int) -> list[tuple[int, np.ndarray]]:
    """One key per part of a set's parity sketch, for the band below its own and for its own.

    Each shingle falls into a part and flips bits there (XOR of its hash), so
    parts that differ number at most the shingles in which two sets differ.
    Similar sets differ in too few to reach every part, hence share a key.
    Parts with hardly a shingle would match by chance; they are left out as
    long as the spare parts outnumber them.
    """
    own = bisect_right(bands, len(tokens)) - 1
    keys = []
    for band in (own - 1, own):
        if band < 0:
            continue
        parts = most_different(band, bands, percent) + 1 + SPARE_PARTS
        part = (tokens % np.uint64(parts)).astype(np.int64)
        flips = np.zeros(parts, np.uint64)
        np.bitwise_xor.at(flips, part, _mix(tokens))
        full = np.bincount(part, minlength=parts) >= THIN
        key = _mix(flips + _mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append((band, key if (~full).sum() > SPARE_PARTS else key[full]))
    return keys


def _signature(tokens: np.ndarray) -> tuple[int, int, int]:
    return len(tokens), int(np.bitwise_xor.reduce(_mix(tokens))), int(_mix(tokens ^ np.uint64(0x5BF03635)).sum())


def most_different(band: int, bands: list[int], percent: int) -> int:
    """In how many shingles two similar sets can differ, if one is in ``band`` and the other there or one above."""
    return (bands[band + 1] + bands[band + 2] - 2) * (100 - percent) // (100 + percent)


def sketch_words(band: int, bands: list[int]) -> int:
    """Length of the bit sketches of a band, in words of 64 bits: two to four bits for each shingle."""
    return min(SKETCH_WORDS, 1 << max(0, (bands[band + 1] - 1).bit_length() - 5))


def bit_sketch(tokens: np.ndarray, words: int) -> np.ndarray:
    """Parity of the shingles that fall on each bit; sketches differ in at most as many bits as sets in shingles."""
    bit = (_mix(tokens ^ np.uint64(0x2545F491)) % np.uint64(64 * words)).astype(np.int64)
    return np.packbits(np.bincount(bit, minlength=64 * words) & 1).view(np.uint64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch (or rows of sketches) that a shorter length would have given."""
    while sketch.shape[-1] > words:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def sketched(texts: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Sketches of all documents, and the sketch parts that several documents share.

    ``kind`` tells the rows apart: DOCUMENT has the number of shingles in
    ``other`` and the bit sketch; EQUAL and CLOSE link a document to
    ``other``; from 0 on it is the size band of a part that ``members``
    documents share, ``low`` and ``who`` telling which.

    Within a batch, documents whose sketches hardly differ (by 1 / COVER of
    what is allowed) from the first one with the same part are linked to it
    and represented by it, so a family of copies sends few rows for each part.
    Representatives of similar documents then differ by at most twice that
    more than is allowed, which is what ``close_links`` looks for.
    """
    bands = size_bands(percent)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            ids, others, kinds, sketches, keys, owners, levels = [], [], [], [], [], [], []
            by_band: dict[int, list[np.ndarray]] = {}
            place: dict[int, list[int]] = {}
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                tokens = shingles(text, words)
                own = bisect_right(bands, len(tokens)) - 1
                sketch = bit_sketch(tokens, sketch_words(own, bands)) if len(tokens) else None
                ids.append(doc_id)
                others.append(len(tokens))
                kinds.append(DOCUMENT)
                sketches.append(None if sketch is None else sketch.tobytes())
                if sketch is None:
                    continue
                same = first.setdefault(_signature(tokens), doc_id)
                if same != doc_id:
                    ids.append(doc_id)
                    others.append(same)
                    kinds.append(EQUAL)
                    sketches.append(None)
                    continue
                for band, part_keys in sketch_keys(tokens, bands, percent):
                    keys.append(part_keys)
                    levels.append(np.full(len(part_keys), band))
                    owners.append(np.full(len(part_keys), len(by_band.setdefault(band, []))))
                    by_band[band].append(folded(sketch, sketch_words(band, bands)))
                    place.setdefault(band, []).append(doc_id)
            if keys:
                rows = pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "kind": np.concatenate(levels), "at": np.concatenate(owners)})
                lead = rows.groupby("key")["at"].transform("first").to_numpy()
                at, kind = rows["at"].to_numpy(), rows["kind"].to_numpy()
                doc_ids, covered = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
                for band, found in by_band.items():
                    bits, names = np.stack(found), np.array(place[band])
                    doc_ids[kind == band] = names[at[kind == band]]
                    late = np.flatnonzero((kind == band) & (lead != at))
                    for some in np.array_split(late, len(late) // 50_000 + 1):
                        apart = np.bitwise_count(bits[at[some]] ^ bits[lead[some]]).sum(axis=1, dtype=np.int64)
                        covered[some] = apart <= most_different(band, bands, percent) // COVER
                    late = late[covered[late]]
                    pairs = np.unique(np.stack([names[at[late]], names[lead[late]]]), axis=1)
                    ids += pairs[0].tolist()
                    others += pairs[1].tolist()
                    kinds += [CLOSE] * pairs.shape[1]
                    sketches += [None] * pairs.shape[1]
                yield rows[["key", "kind"]].assign(doc_id=doc_ids, other=None, sketch=None)[~covered]
            spread = _mix(np.array(ids, np.int64).view(np.uint64) + np.arange(len(ids), dtype=np.uint64)).view(np.int64)
            yield pd.DataFrame({"key": spread, "kind": kinds, "doc_id": ids, "other": others, "sketch": sketches})

    rows = texts.mapInPandas(find, "key long, kind int, doc_id long, other long, sketch binary")
    same_part = "over (partition by key, kind)"
    shared = rows.selectExpr(
        "*", f"count(*) {same_part} AS members", f"min(doc_id) {same_part} AS low", f"bit_xor(xxhash64(doc_id)) {same_part} AS who"
    )
    return saved(shared.where("kind < 0 OR members > 1"), "sketches")


def in_blocks(rows: DataFrame, compared: int) -> DataFrame:
    """Deal groups of more than ``compared`` members into blocks, every two of which meet as (one, two)."""
    blocks = F.ceil(F.col("members") / compared).cast("int")
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other")).drop("own", "other", "members")


def close_links(rows: DataFrame, percent: int = PERCENT, compared: int = COMPARED_SKETCHES) -> DataFrame:
    """Links (a, b) that connect all documents with a common part and close bit sketches.

    Many parts are shared by the very same documents; one of them is enough.
    """
    bands = size_bands(percent)
    parts = rows.where("kind >= 0").select("key", "kind", "doc_id", "members", "low", "who")
    needed = parts.groupBy("kind", "members", "low", "who").agg(F.min("key").alias("key")).select("key", "kind")
    sketches = rows.where(F.col("kind") == DOCUMENT).select("doc_id", "sketch")
    groups = in_blocks(parts.join(needed, ["key", "kind"], "left_semi").drop("low", "who"), compared).join(sketches, "doc_id")
    group = ["key", "kind", "one", "two"]

    def compare(members: pd.DataFrame) -> list[tuple[int, int]]:
        ids, band = members["doc_id"].to_numpy(), int(members["kind"].iat[0])
        words, most = sketch_words(band, bands), most_different(band, bands, percent)
        most += 2 * (most // COVER)
        bits = np.stack([folded(np.frombuffer(s, np.uint64), words) for s in members["sketch"]])
        root, links = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            later = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
            close = later[np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64) <= most]
            for r, j in zip(*np.unique(root[close], return_index=True), strict=True):
                links.append((ids[i], ids[close[j]]))
                root[root == r] = root[i]
        return links

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (batch[group] != batch[group].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            rest = batch.iloc[starts[-1] :]
            links = [link for a, b in zip(starts[:-1], starts[1:], strict=True) for link in compare(batch.iloc[a:b])]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if rest is not None:
            yield pd.DataFrame(compare(rest), columns=["a", "b"], dtype="int64")

    close = groups.repartition(*group).sortWithinPartitions(*group).mapInPandas(find, "a long, b long")
    return close.union(rows.where(F.col("kind") == CLOSE).select("doc_id", "other"))


def _similar(sets: list[np.ndarray], ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between similar sets."""
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    ends = np.cumsum(np.bincount(tokens))
    owners = owner[order]
    begins = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets)):
        if (root == root[i]).all():
            break
        own = tokens[begins[i] : begins[i] + sizes[i]]
        shared = np.bincount(np.concatenate([owners[ends[t - 1] if t else 0 : ends[t]] for t in own]), minlength=len(sets))
        alike = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for r in np.unique(root[alike & (root != root[i])]):
            other = np.flatnonzero(alike & (root == r))[0]
            links.append((int(ids[i]), int(ids[other])))
            root[root == r] = root[i]
    return links


def similar_links(
    texts: DataFrame, rows: DataFrame, words: int = WORDS, percent: int = PERCENT, compared: int = COMPARED_SETS
) -> DataFrame:
    """Links (a, b) that connect exactly the documents connected by similar pairs.

    ``rows`` are the sketches of the texts.  Documents with close sketches form
    clusters, which hold every similar pair.  Whole shingle sets are compared
    inside a cluster, and only links that join two groups are kept.
    """
    equal = rows.where(F.col("kind") == EQUAL).selectExpr("doc_id AS a", "other AS b")
    clusters = components(close_links(rows, percent)).withColumnRenamed("node", "doc_id")
    sized = clusters.join(clusters.groupBy("component").agg(F.count("*").alias("members")), "component")

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(tokens=[shingles(t, words).tobytes() for t in batch["text"]]).drop(columns="text")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id").reset_index(drop=True)
        again = block.duplicated("tokens")
        lead = block.groupby("tokens")["doc_id"].transform("first")
        links = list(zip(block["doc_id"][again], lead[again], strict=True))
        block = block[~again]
        links += _similar([np.frombuffer(t, np.uint64) for t in block["tokens"]], block["doc_id"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    likely, _ = split_by_ids(texts, "doc_id", clusters.select("doc_id"))
    clustered = likely.join(sized, "doc_id").select("doc_id", "text", "component", "members")
    sets = clustered.mapInPandas(sets_of, "doc_id long, component long, members long, tokens binary")
    found = in_blocks(sets, compared).groupBy("component", "one", "two").applyInPandas(compare, "a long, b long")
    return equal.unionByName(found)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near duplicates of every document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest id reachable by links.  Null, empty and blank texts have no
    shingles and no links.  Ids must be unique; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = sketched(texts, words, percent)
    groups = components(similar_links(texts, rows, words, percent)).withColumnRenamed("node", "doc_id")
    return (
        rows.where(F.col("kind") == DOCUMENT)
        .select("doc_id", F.col("other").alias("n_shingles"))
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document (the smallest id) of each group of near duplicates, columns unchanged."""
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    links = similar_links(texts, sketched(texts, words, percent), words, percent)
    gone = components(links).where("node <> component").select(F.col("node").alias("gone"))
    likely, others = split_by_ids(docs, id_col, gone)
    return others.union(likely.join(gone, likely[id_col] == gone["gone"], "left_anti"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table: three-word shingles, at least 90 % in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)
