"""Document fingerprints as invertible Bloom lookup sketches of paragraph digests.

A sketch is a fixed number of cells.  Every digest is added to three of them:
a cell counts its digests and keeps the XOR of the digests and of their check
values.  Subtracting the sketches of two versions cancels what they share;
peeling then recovers the digests that differ, without either text.  All of
it is Spark expressions on arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph is a line; long lines are cut at the first sentence end after 100 characters.
PARAGRAPH = r"[^\n]{100,}?[.!?](?=\s|$)|[^\n]+"
WIDTH = 8
GROUP = 8
RETRY_WIDTHS = (6, 24, 96)
ROUNDS = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda all_, one: all_.bitwiseXOR(one))


def _slot(digest: Column, row: Column, width: int) -> Column:
    """The cell of a digest in one of the three rows of cells, from its own bits."""
    return F.pmod(F.call_function("shiftright", digest, row * 13), F.lit(width))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for null or empty text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """Three rows of ``width`` cells holding ``digests``."""

    def cell(place: Column) -> Column:
        row, slot = (place / width).cast("int"), place % width
        return _let(
            F.filter(digests, lambda d: _slot(d, row, width) == slot),
            lambda own: F.struct(
                F.size(own).alias("count"), _xor(own).alias("digest"), _xor(F.transform(own, _check)).alias("check")
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), cell)


def subtract(one: Column, other: Column) -> Column:
    """The sketch of what only one of two sketches holds."""
    return F.zip_with(
        one,
        other,
        lambda a, b: F.struct(
            (a["count"] - b["count"]).alias("count"),
            a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
            a["check"].bitwiseXOR(b["check"]).alias("check"),
        ),
    )


def peel(difference: Column, width: int = WIDTH) -> Column:
    """How many digests a subtracted sketch holds; null if it cannot be emptied.

    A cell with one digest gives it away; taking that digest out of its other
    cells frees more, round by round.
    """

    def take_out(state: Column, lone: Column) -> Column:
        def rest(cell: Column, place: Column) -> Column:
            row, slot = (place / width).cast("int"), place % width
            return _let(
                F.filter(lone, lambda d: _slot(d["digest"], row, width) == slot),
                lambda own: F.when(F.size(own) == 0, cell).otherwise(
                    F.struct(
                        (cell["count"] - F.aggregate(own, F.lit(0), lambda n, d: n + d["count"])).alias("count"),
                        cell["digest"].bitwiseXOR(_xor(F.transform(own, lambda d: d["digest"]))).alias("digest"),
                        cell["check"].bitwiseXOR(_xor(F.transform(own, lambda d: d["check"]))).alias("check"),
                    )
                ),
            )

        return F.struct(
            F.transform(state["cells"], rest).alias("cells"),
            (state["found"] + F.size(lone)).alias("found"),
            F.lit(False).alias("stuck"),
        )

    def round_(state: Column, _: Column) -> Column:
        lone = F.array_distinct(
            F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (c["check"] == _check(c["digest"])))
        )
        stuck = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("stuck"))
        return F.when(state["stuck"], state).otherwise(
            _let(lone, lambda ready: F.when(F.size(ready) == 0, stuck).otherwise(take_out(state, ready)))
        )

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("stuck"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        round_,
        lambda end: F.when(F.forall(end["cells"], lambda c: (c["count"] == 0) & (c["digest"] == 0)), end["found"]),
    )


def _count_in_groups(one: Column, other: Column) -> Column:
    """Differing digests, from a fresh sketch for each group of about ``GROUP`` digests.

    A group whose sketch cannot be emptied is sketched again, larger.
    """
    groups = F.ceil((F.size(one) + F.size(other)) / GROUP).cast("int")

    def own(digests: Column, group: Column) -> Column:
        return F.filter(digests, lambda d: F.pmod(F.call_function("shiftrightunsigned", d, F.lit(40)), groups) == group)

    def count(pair: Column) -> Column:
        tries = [peel(subtract(sketch(pair["one"], w), sketch(pair["other"], w)), w) for w in RETRY_WIDTHS]
        return F.coalesce(*tries, F.size(pair["one"]) + F.size(pair["other"]))

    counts = F.transform(
        F.sequence(F.lit(0), groups - 1),
        lambda g: _let(F.struct(own(one, g).alias("one"), own(other, g).alias("other")), count),
    )
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def likeness(one: Column, other: Column, sketch_one: Column, sketch_other: Column) -> Column:
    """Share of paragraphs that two texts have in common, from 0 to 1.

    Their stored sketches are tried first.  If too much differs for them, the
    digests are sketched again, larger each time.  Two empty texts are alike.
    """
    total = F.size(one) + F.size(other)
    differing = F.coalesce(peel(subtract(sketch_one, sketch_other)), _count_in_groups(one, other))
    return F.when(total == 0, 1.0).otherwise(1 - differing / total)


def as_text(cells: Column) -> Column:
    """A sketch as hexadecimal text; equal texts have equal fingerprints."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["count"]), F.hex(c["digest"]), F.hex(c["check"]))), " ")


def with_fingerprint(docs: DataFrame, text_col: str, digests: str, cells: str) -> DataFrame:
    """``docs`` with the paragraph digests and the sketch of a text column."""
    return docs.withColumn(digests, paragraph_digests(F.col(text_col))).withColumn(cells, sketch(F.col(digests)))
