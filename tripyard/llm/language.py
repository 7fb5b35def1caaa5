"""Language identification with string kernels and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.corpus import read_table, text_or_empty

ORDERS = (1, 2, 3)
BUCKETS = 1 << 13
PIECE_BYTES = 2048
PART_BYTES = PIECE_BYTES << 10
LANDMARKS = 400
SAMPLE_PER_LANGUAGE = 200
SAMPLE_CHARS = 50_000
RIDGE = 1e-3
UNKNOWN = "und"

# Bytes as the kernel sees them: lower case, every other ASCII character a space.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _presence(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each piece of each text has: a 0/1 row per piece, and the piece's text."""
    counts = np.array([max(1, -(-len(t) // PIECE_BYTES)) for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    has = np.zeros((len(owner), BUCKETS), np.float32)
    lengths = np.array([len(t) for t in texts])
    codes = _FOLD[np.frombuffer(b"".join(texts), np.uint8)]
    starts = np.cumsum(lengths) - lengths
    within = np.arange(len(codes)) - np.repeat(starts, lengths)
    piece = np.repeat(np.cumsum(counts) - counts, lengths) + within // PIECE_BYTES
    gram = np.zeros_like(codes)
    for n in range(1, max(ORDERS) + 1):
        gram = gram[: len(codes) - n + 1] * np.uint32(257) + codes[n - 1 :]
        if n in ORDERS:
            inside = piece[: len(gram)] == piece[n - 1 :]
            slot = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            has[piece[: len(gram)][inside], slot[inside]] = 1
    return has, owner


def _bounded_parts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Texts as lists of bounded size, with the text that each part is of; parts end where pieces do."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text)), PART_BYTES):
            if size + len(text[start : start + PART_BYTES]) > PART_BYTES:
                yield np.array(numbers), parts
                numbers, parts, size = [], [], 0
            numbers.append(i)
            parts.append(text[start : start + PART_BYTES])
            size += len(parts[-1]) + PIECE_BYTES
    yield np.array(numbers), parts


def _unit(has: np.ndarray) -> np.ndarray:
    """Rows scaled so that a dot product is the share of n-grams two pieces have in common."""
    has /= np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))
    return has


class LanguageModel:
    """One-versus-rest scores of n-gram presence, ready for matrix products."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights, bias

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The best language of each whole text, and its share of the softmax over all."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total, pieces = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for numbers, parts in _bounded_parts(texts):
            has, owner = _presence(parts)
            np.add.at(total, numbers[owner], _unit(has) @ self.weights + self.bias)
            np.add.at(pieces, numbers[owner], 1)
        mean = 6 * total / pieces[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return [self.languages[i] for i in best], share[np.arange(len(texts)), best]


def train(texts: list[bytes], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression of each language against the rest.

    The kernel of two pieces of text is the normalised number of n-grams
    (one to three bytes) that both have.  Nystroem landmarks stand in for the
    full kernel matrix: pieces are described by their kernels to
    ``landmarks`` sample pieces, whitened.  Because the kernel is linear in
    n-gram presence, the result folds into one weight per n-gram and language.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    has, owner = _presence(texts)
    x = _unit(has)
    label = np.array([names.index(v) for v in languages])[owner]
    rng = np.random.default_rng(7)
    marks = np.sort(rng.permutation(len(x))[:landmarks])
    spread, axes = np.linalg.eigh((x[marks] @ x[marks].T).astype(float))
    keep = spread > 1e-6 * spread.max()
    project = x[marks].T.astype(float) @ (axes[:, keep] / np.sqrt(spread[keep]))
    z = x @ project
    centre = z.mean(axis=0)
    wanted = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    share = np.bincount(label, minlength=len(names)) / len(label)
    # Rare languages count as much as common ones.
    heavy = (1 / (share * len(names)))[label][:, None]
    inner = (z - centre).T @ ((z - centre) * heavy) + ridge * len(z) * np.eye(z.shape[1])
    mean = (wanted * heavy).sum(axis=0) / heavy.sum()
    solved = np.linalg.solve(inner, (z - centre).T @ ((wanted - mean) * heavy))
    return LanguageModel(names, (project @ solved).astype(np.float32), mean - centre @ solved)


def fit_languages(
    docs: DataFrame,
    learn_from: Column | None = None,
    per_language: int = SAMPLE_PER_LANGUAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample: about ``per_language`` labelled documents of each language.

    Only texts of up to ``SAMPLE_CHARS`` characters are learned from, which
    bounds what the driver holds; predictions read texts of any length.

    ``learn_from`` limits which rows may be learned from.  Documents are
    picked by a hash of their id, so the sample is the same on every run.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (F.length(text_col) <= SAMPLE_CHARS))
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return train([], [])
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, per_language / n)]), F.col(lang_col))
    luck = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    # Only the sample's texts reach the driver.
    sample = labelled.where(luck < share).select(id_col, lang_col, text_col)
    rows = sorted(sample.collect(), key=lambda r: (r[0], r[1], r[2]))
    return train([r[2].encode() for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (0 to 1).

    Long texts are scored piece by piece and averaged.  Null texts and texts
    without a letter get ``und`` and score 0.  Only the text is looked at.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() if ok else b"" for t, ok in zip(batch["text"], batch["ok"], strict=True)]
            size = np.cumsum([len(t) + PIECE_BYTES for t in texts]) // (PIECE_BYTES << 10)
            for _, rows in batch.groupby(size):
                some = [texts[i] for i in rows.index]
                found, sure = model.predict(some)
                known = rows["ok"].to_numpy(bool)
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"], "lang_pred": np.where(known, found, UNKNOWN), "score": np.where(known, sure, 0.0)}
                )

    ok = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"), ok.alias("ok"))
    return rows.mapInPandas(score, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 4 == 2


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document of the table."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs, ~held_out())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents whose language cannot be told; ``lang`` says what the others' texts are in.

    The model's answer replaces a given language, which may be missing or
    wrong.  Null texts and texts without a letter go.  Where no document has a
    language there is nothing to learn from, and all others stay as they are.
    """
    model = fit_languages(docs, ~held_out(id_col), id_col=id_col, text_col=text_col, lang_col=lang_col)
    known = docs.where(F.col(text_col).rlike(r"\p{L}"))
    if not model.languages:
        return known

    @F.pandas_udf("string")
    def predicted(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict([t.encode() for t in texts])[0], dtype=object)

    return known.withColumn(lang_col, predicted(text_col))
