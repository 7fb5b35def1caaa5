"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm import byte_bpe, exact_dedup, fingerprints, jaccard_join, language, main_text, mixing, repeated_bytes
from tripyard.llm import repeated_windows, sharding
from tripyard.llm.corpus import split_by_ids
from tripyard.llm.repeats import word_codes
from tripyard.llm.suffix_arrays import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n int, start int, part int"


def made_up_texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, self-repetition, odd and empty texts."""
    rng = random.Random(5)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(n)]

    base, passage = words(300), words(60)
    near = base.copy()
    near[150] = "changed"
    texts: list[str | None] = [" ".join(base), " ".join(near), " ".join(base), "  ".join(base), None, "", "   ", "a", "=" * 700]
    texts += [" ".join(words(40) + passage + words(rng.randint(0, 50))) for _ in range(6)]
    texts += [" ".join(passage * 3), "One Two", "one two", "x\ty\nz " * 80, "日本語 текст 🙂 " * 30]
    return dict(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, 2, 3) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict[int, tuple]:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def without(items, gone):
    return [x for x, g in zip(items, gone, strict=True) if not g]


def test_suffix_array_sorts_every_suffix():
    rng = random.Random(1)
    for _ in range(500):
        codes = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(np.array(codes, np.int64)).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:])


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_bytes(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    seen, expected = set(), {}
    for i, text in sorted(made_up_texts().items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, bytes(without(data, gone)))
    assert {i: (*r[:3], bytes(r[3])) for i, r in by_id(repeated_bytes.remove_repeated_bytes(docs)).items()} == expected


def test_repeated_windows(docs):
    words = {i: (t or "").encode().split() for i, t in made_up_texts().items()}
    windows = [tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34)]
    repeated = {w for w in windows if windows.count(w) > 1}
    expected = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - 34):
            if tuple(own[k : k + 35]) in repeated:
                gone[k : k + 35] = [True] * 35
        expected[i] = (len(own), sum(gone), b" ".join(without(own, gone)).decode())
    assert by_id(repeated_windows.remove_repeated_windows(docs)) == expected


def test_exact_groups(docs):
    even = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in made_up_texts().items()}
    groups = {i: [j for j, other in even.items() if other == text] for i, text in even.items()}
    expected = {
        i: (min(g), len(g), min(g) == i, hashlib.sha256(even[i].encode()).hexdigest()) for i, g in groups.items()
    }
    assert by_id(exact_dedup.exact_groups(docs)) == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(g) for g in groups.values()}


def test_near_duplicates(docs):
    sets = {}
    for i, text in made_up_texts().items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert by_id(jaccard_join.near_duplicates(docs)) == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent", "compared"), [(5, 80, 10_000), (3, 90, 20)])
def test_near_duplicates_around_the_threshold(spark, monkeypatch, words, percent, compared):
    """Made-up families that share a passage and whose members differ by a few words each."""
    monkeypatch.setattr(jaccard_join.close_links, "__defaults__", (percent, compared))
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(80)]
    texts = {}
    for _ in range(40):
        text = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 40, 120, 400]))] + passage
        for _ in range(6):
            text = text.copy()
            for _ in range(rng.randint(0, 1 + len(text) // 50)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(10**6)}"
            texts[len(texts)] = text
    sets = {i: {tuple(t[k : k + words]) for k in range(len(t) - words + 1)} for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").repartition(4)
    found = by_id(jaccard_join.near_duplicates(docs, words, percent))
    assert {i: g for i, (_, g) in found.items()} == group
    assert 40 < len(set(group.values())) < len(group)


def test_large_clusters_are_compared_in_blocks(docs):
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    rows = jaccard_join.sketched(texts)
    small = jaccard_join.components(jaccard_join.similar_links(texts, rows, compared=2))
    whole = jaccard_join.components(jaccard_join.similar_links(texts, rows))
    assert by_id(small) == by_id(whole) != {}


def test_token_ids_match_the_library_and_decode_back(docs):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.read_vocabulary()
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={}
    )
    found = by_id(byte_bpe.tokenize(docs, vocabulary))
    for i, text in made_up_texts().items():
        assert np.frombuffer(found[i][0], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i][1]) == (text or "").encode()


def test_long_batches_are_encoded_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 1000)
    vocabulary = byte_bpe.read_vocabulary()
    texts = ["one two " * 50, None, "", "three " * 500, *["four"] * 400]
    parts = list(byte_bpe.encode_slices(pa.array(texts), byte_bpe._Words(vocabulary)))
    starts = np.cumsum([0, *map(len, parts)])
    for first, last in zip(starts, starts[1:]):
        assert last - first == 1 or sum(len(t or "") for t in texts[first:last]) <= 1000
    ids = [i for part in parts for i in part.to_pylist()]
    assert [None if i is None else b"".join(vocabulary[n] for n in np.frombuffer(i, "<u4")).decode() for i in ids] == texts


def test_shards_are_contiguous_and_balanced(docs):
    found = sorted(by_id(sharding.balanced_shards(docs, 3)).items())
    sizes = [len((t or "").encode()) + 1 for t in made_up_texts().values()]
    assert [r[0] for _, r in found] == sizes
    shards = [r[2] for _, r in found]
    assert shards == sorted(shards)
    for shard in range(3):
        own = [r for _, r in found if r[2] == shard]
        assert [r[3] for r in own] == list(range(len(own)))
        assert abs(sum(r[0] for r in own) - sum(sizes) / 3) <= max(sizes)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), "en", rng.choice(["a", "b", "c", None]), 1, 2, 3) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (mixing.mix_sources(d, block=50).toPandas() for d in (docs, docs.repartition(7)))
    assert first.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert first["copies"].max() <= 3
    for _, own in first.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iat[0]) <= 40
    assert abs(first.groupby("source", dropna=False)["target"].first().sum() - first["size"].sum()) < 1e-6


def test_last_short_document_of_a_large_table_is_in_the_last_shard(spark):
    rows = [(i, "x" * 5_000_000) for i in range(16)] + [(99, "x")]
    found = by_id(sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8))
    assert found[99][2] == 7 and found[0][2] == 0


def test_long_words_with_equal_polynomial_hashes_are_told_apart():
    """Thue-Morse words of 1,024 letters collide modulo 2^64 whatever the base is."""
    word = b"a"
    while len(word) < 1024:
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    first, second = word_codes(word + b" " + word.translate(bytes.maketrans(b"ab", b"ba")))
    assert first != second


def test_taking_the_mix_keeps_clashing_columns(spark):
    rows = [(i, "w " * (i % 9), "en", "ab"[i % 2], i, 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id long, copies int")
    taken = mixing.take_mix(docs)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    assert taken.columns == docs.columns
    assert sorted(map(tuple, taken.collect())) == sorted(r for r in rows for _ in range(copies[r[0]]))


def test_dropping_near_copies_keeps_one_of_each_group(docs):
    group = {i: g for i, (_, g) in by_id(jaccard_join.near_duplicates(docs)).items()}
    kept = jaccard_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) != sorted(group)


def test_splitting_by_ids_separates_surely_and_loses_nothing(spark):
    rows = spark.range(20_000).selectExpr("id AS bucket", "id AS bits")
    wanted = spark.range(0, 20_000, 40)
    likely, others = ([r["bucket"] for r in part.collect()] for part in split_by_ids(rows, "bucket", wanted))
    assert sorted(likely + others) == list(range(20_000))
    assert set(range(0, 20_000, 40)) <= set(likely) and len(likely) < 2_000


def test_documents_without_a_language_go_and_the_others_get_theirs(spark):
    rng = random.Random(3)
    common = {"en": ["the", "and", "with", "thing"], "de": ["der", "und", "nicht", "über"]}
    rows = [(i, " ".join(rng.choices(common[lang], k=30)), lang) for i in range(80) for lang in [rng.choice(list(common))]]
    odd = [(900, None, "en"), (901, "12 !", "de"), (902, "the thing and " * 200_000, None), (903, "", None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["lang"] for r in language.drop_unidentified(docs).collect()} == {**{r[0]: r[2] for r in rows}, 902: "en"}
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert language.drop_unidentified(unlabelled).count() == len(rows) + 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    common = {"en": ["the", "and", "with", "thing"], "de": ["der", "und", "nicht", "über"], "fr": ["le", "et", "être", "que"]}
    rows = [(i, " ".join(rng.choices(common[lang], k=30)), lang, "s", 1, 2, 3) for i in range(150) for lang in [rng.choice(list(common))]]
    docs = spark.createDataFrame([*rows, (900, None, "en", "s", 1, 2, 3), (901, "12 !", "de", "s", 1, 2, 3)], SCHEMA)
    found = by_id(language.identify(docs, language.fit_languages(docs, ~language.held_out())))
    assert found[900] == found[901] == ("und", 0.0)
    assert sum(found[r[0]][0] == r[2] for r in rows) >= 0.98 * len(rows)


def test_sketches_count_differing_paragraphs(spark):
    rng = random.Random(4)
    versions = [[f"line {rng.randint(0, 60)}" for _ in range(rng.randint(0, 50))] for _ in range(40)]
    rows = [(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(zip(versions, versions[1:], strict=False))]
    df = fingerprints.with_fingerprint(spark.createDataFrame(rows, "doc_id long, x string, y string"), "x", "dx", "cx")
    df = fingerprints.with_fingerprint(df, "y", "dy", "cy")
    found = by_id(df.select("doc_id", fingerprints.likeness(*[df[c] for c in ("dx", "dy", "cx", "cy")])))
    for i, (a, b) in enumerate(zip(versions, versions[1:], strict=False)):
        total = len(set(a)) + len(set(b))
        assert found[i][0] == pytest.approx(1 - len(set(a) ^ set(b)) / total if total else 1.0)


def test_main_text_keeps_the_article_only(spark):
    page = (
        "<body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text that runs on for a while.<p>Second one, also long enough."
        "<div class='ad-slot'>Buy</div></article><div id=comments><p>A reader's remark</p></div><form><input>Name</form></body>"
    )
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", None), (3, None, ""), (4, "x", "no markup")]
    found = by_id(main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[1][1] == "A & B\nFirst bold text that runs on for a while.\nSecond one, also long enough."
    assert (found[2][1], found[3][1], found[4][1]) == ("", "", "no markup")


def test_hosts_vote_out_repeated_containers_only(spark):
    """Made-up pages: class names say nothing, one box is the same on every page, introductions stand beside the text."""

    def page(i: int) -> str:
        return (
            f"<body><div class=qa><p>Introduction {i}</p></div><div class=qb><p>{f'Long story number {i} goes on. ' * 20}</p></div>"
            f"<div class=qc>Call us today</div><div class=qd><a href=/{i}>Read part {i}</a></div></body>"
        )

    def text(i: int) -> str:
        return f"Introduction {i}\n{('Long story number ' + str(i) + ' goes on. ') * 20}".strip()

    rows = [(i, "http://many.example/x", page(i)) for i in range(5)]
    rows += [(i, "http://copies.example/x", page(9)) for i in range(10, 16)]  # six copies of one page agree on nothing
    rows += [(20, "http://many.example/y", "<body><div class=qc>Call us today</div></body>"), (21, "http://many.example/z", None)]
    found = by_id(main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert [found[i][1] for i in range(5)] == [text(i) for i in range(5)]
    assert {found[i][1] for i in range(10, 16)} == {f"{text(9)}\nCall us today\nRead part 9"}
    assert (found[20][1], found[21][1]) == ("Call us today", "")


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for operator in (
        repeated_bytes.remove_repeated_bytes,
        repeated_windows.remove_repeated_windows,
        exact_dedup.exact_groups,
        jaccard_join.near_duplicates,
        sharding.balanced_shards,
        mixing.mix_sources,
    ):
        assert operator(none).count() == 0
    assert main_text.main_text(none.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))).count() == 0
