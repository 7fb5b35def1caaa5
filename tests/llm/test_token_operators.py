"""Token files, token alignment and the Merkle manifest against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm import entropy_coding, merkle, token_alignment, token_files, word_tokens

SCHEMA = "doc_id long, source string, text string, ids string, start int, tree string"
SIGNS = [" ", " ", " ", "\n", "a", "b", "The", "é", " ", "　", "。", "1", "'s", "!", "日", "\t", "▁", "<|endoftext|>", "<0x41>", "\x85", "\r", "🙂"]


def made_up_texts(n: int = 60) -> dict[int, str | None]:
    rng = random.Random(8)
    texts: list[str | None] = ["".join(rng.choices(SIGNS, k=rng.randint(0, 40))) for _ in range(n)]
    return dict(enumerate([*texts, None, "", " ", "=" * 3000, "one two, three. " * 3000, "plain words", "plain words"]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"s{i % 3}" if i % 5 else None, t, "x", 1, "y") for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    path = word_tokens.vocabulary_path
    return word_tokens.ByteVocabulary(path(word_tokens.BYTE_VOCABULARY)), word_tokens.PieceVocabulary(path(word_tokens.PIECE_VOCABULARY))


def test_words_encoded_once_give_the_ids_of_whole_texts(vocabularies):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 60))) for _ in range(4000)]
    found = vocabularies[0].encode(pa.array(texts))
    for i, whole in enumerate(vocabularies[0].library.encode_batch(texts, add_special_tokens=False)):
        assert found.values[found.starts[i] : found.starts[i + 1]].tolist() == whole.ids, texts[i]


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 262_144, 300_000])
def test_coded_ids_come_back(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 50_000
    table = entropy_coding.FrequencyTable(np.bincount(np.append(ids, 7)))
    block = entropy_coding.encode(ids, table)
    parts = list(entropy_coding.decode_segments(block, table))
    assert np.concatenate([np.zeros(0, int), *parts]).tolist() == ids.tolist()
    if len(parts) > 1:
        assert next(entropy_coding.decode_segments(block, table, range(1, 2))).tolist() == parts[1].tolist()
    if n > 1:
        with pytest.raises(ValueError):
            damaged = bytearray(block)
            damaged[entropy_coding.HEADER.size + 14] ^= 8
            list(entropy_coding.decode_segments(bytes(damaged), table))


def test_token_files_are_read_back_in_order(spark, docs, vocabularies, scratch):
    token_files.write_documents(docs, scratch + "/files", block_tokens=500)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, scratch + "/files").collect()}
    start = 0
    for i, text in made_up_texts().items():
        ids = [*vocabularies[0].library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(found) == len(made_up_texts())


def test_alignment(docs, vocabularies):
    a_side, b_side = vocabularies
    expected, holders = {}, Counter()
    for i, text in made_up_texts().items():
        expected[i] = (0, 0, 0, [], "")
        b = b_side.library.encode(text or "")
        if not b or b"".join(b_side.token_bytes[t] for t in b) != f" {text}".encode():
            continue
        a = a_side.library.encode(" " + text, add_special_tokens=False).ids
        # Which tokens cover each byte gives both overlaps and groups.
        cover = [[k for k, t in enumerate(ids) for _ in side.token_bytes[t]] for ids, side in ((a, a_side), (b, b_side))]
        links = [(a[x], b[y]) for x, y in sorted(set(zip(*cover, strict=True)))]
        last = [{k for k in range(len(c)) if k + 1 == len(c) or c[k] != c[k + 1]} for c in cover]
        groups, start = [], 0
        for end in sorted(last[0] & last[1]):
            sides = [",".join(str(ids[k]) for k in range(c[start], c[end] + 1)) for c, ids in zip(cover, (a, b), strict=True)]
            groups.append("|".join(sides))
            start = end + 1
        expected[i] = (len(a), len(b), len(groups), links, ";".join(groups))
        holders.update(set(links))
    highest = {a: max(n for (x, _), n in holders.items() if x == a) for a, _ in holders}
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align(docs, chunk_bytes=2000).collect()}
    assert found == {
        i: (n_a, n_b, groups, len(links), sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links), spelled)
        for i, (n_a, n_b, groups, links, spelled) in expected.items()
    }


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest(docs, levels):
    def h(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def climb(nodes: list[str]) -> list[list[str]]:
        tree = [nodes]
        while len(tree[-1]) > 1:
            tree.append([h("".join(tree[-1][i : i + 4])) for i in range(0, len(tree[-1]), 4)])
        return tree

    sources: dict[str | None, list] = {}
    for i, text in made_up_texts().items():
        source = f"s{i % 3}" if i % 5 else None
        sources.setdefault(source, []).append((i, *[h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, t))) for t in (text, "new" if i % 4 == 0 else text)]))
    order = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = [climb([leaf for _, leaf, _ in sources[s]]) for s in order]
    top = climb([t[-1][0] for t in trees])
    expected = {}
    for s, source in enumerate(order):
        for k, (i, leaf, node) in enumerate(sources[source]):
            around = ""
            for tree, place in ((trees[s], k), (top, s)):
                for nodes in tree[:-1]:
                    run = nodes[place // 4 * 4 :][:4]
                    around += "".join(run[: place % 4] + run[place % 4 + 1 :])
                    run[place % 4] = node
                    node, place = h("".join(run)), place // 4
            expected[i] = (leaf, trees[s][-1][0], top[-1][0], h(around), node, node == top[-1][0])
    fields = [F.col("doc_id"), F.col("source")]
    changed = F.when(F.col("doc_id") % 4 == 0, "new").otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", *[merkle.leaf_digest([*fields, t]).alias(c) for t, c in ((F.col("text"), "leaf"), (changed, "claimed"))])
    found = {r["doc_id"]: r for r in merkle.manifest(rows, merkle.Shape(4, levels)).collect()}
    assert {i: tuple(r[c] for c in ("leaf", "subroot", "root", "siblings_sha256", "folded_root", "verified")) for i, r in found.items()} == expected
    assert all(r["copied"] is None or r["copied"][-1] == r["folded_root"] for r in found.values())


def test_tampering_lowers_ascii_letters_of_chosen_documents(docs):
    for r in docs.select("doc_id", "text", merkle.tampered_text().alias("now")).collect():
        chosen = r["text"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0
        assert r["now"] == ("".join(c.lower() if c.isascii() else c for c in r["text"]) if chosen else r["text"])


def test_empty_tables(spark, docs, scratch):
    none = docs.where("doc_id < 0")
    token_files.write_documents(none, scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0
    assert token_alignment.align(none).count() == 0
    assert merkle.manifest(none.select("doc_id", "source", F.lit("a").alias("leaf"), F.lit("a").alias("claimed"))).count() == 0
