"""Column-level parsing rules for raw trip text.

Every rule is a ``Column -> Column`` function built from Spark built-ins, so
it stays inside whole-stage code generation and behaves the same whatever the
session's ANSI setting is.  Text that a rule cannot read becomes NULL (or the
rule's default) instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text: optional white space and sign, then digits with an
# optional fraction ("1.", "1.9") or a bare fraction (".5").  The fraction is
# dropped, so the value is truncated toward zero, as a non-ANSI cast does.
INT_TEXT = r"^\s*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)\s*$"
# The same pattern with named groups, for a one-pass rewrite to sign, 0, digits.
INT_REWRITE = r"^\s*(?<sign>[+-]?)(?:(?<digits>[0-9]+)(?:\.[0-9]*)?|\.[0-9]*)\s*$"

# Floating-point text: decimal or exponent form, or NaN / Inf / Infinity in
# any case, with optional surrounding white space.  Group 1 is the number.
FLOAT_TEXT = (
    r"^\s*((?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity)))|(?i:[+-]?nan))\s*$"
)

# The one timestamp layout raw trips use: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_LAYOUT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit int the way a non-ANSI cast does.

    ``'1.9'`` gives 1, ``'-1.9'`` gives -1, ``'.5'`` gives 0 and ``' 2 '``
    gives 2; junk, exponent forms and values outside the int range give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), F.regexp_replace(c, INT_REWRITE, "${sign}0${digits}").try_cast("int"))


def lenient_float(c: Column | str) -> Column:
    """Read text as the nearest 32-bit float; NULL for anything unreadable.

    The pattern admits only decimal, exponent and NaN/Infinity forms; the
    cast itself trims the surrounding white space.
    """
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT), c.try_cast("float"))


def int_code(c: Column | str, default: int = -1) -> Column:
    """A code column: NULL becomes ``default`` first, then the lenient int read."""
    return lenient_int(F.coalesce(_col(c), F.lit(str(default))))


def non_negative(c: Column | str, type_: str = "int") -> Column:
    """A count or distance: NULL, junk and negatives become 0; NaN stays NaN."""
    if type_ == "int":
        v = lenient_int(c)
        zero = F.lit(0)
    elif type_ == "float":
        v = lenient_float(c)
        zero = F.lit(0.0).cast("float")
    else:
        raise ValueError(f"non_negative supports 'int' and 'float', not {type_!r}")
    return F.when(v.isNull() | (v < 0), zero).otherwise(v)


def zero_fill(c: Column | str) -> Column:
    """A money column: NULL and junk become 0.0; negatives are kept."""
    return F.coalesce(lenient_float(c), F.lit(0.0).cast("float"))


def normalize_flag(c: Column | str, default: str = "N") -> Column:
    """A Y/N flag: NULL becomes ``default``, spaces are trimmed, then upper case.

    Only U+0020 is trimmed (tabs stay) and values are not restricted to Y/N.
    """
    return F.upper(F.trim(F.coalesce(_col(c), F.lit(default))))


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; NULL otherwise.

    Fractions, a ``T`` separator, one-digit parts, impossible dates and junk
    all give NULL.  The parts are assembled with an explicit UTC zone, so the
    result does not depend on the session time zone.
    """
    c = _col(c)
    # The layout is fixed-width, so once the pattern matches, parts are substrings.
    part = [F.substring(c, pos, n).try_cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp(part[0], part[1], part[2], part[3], part[4], part[5], F.lit("UTC")),
    )


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of whole numbers (``b`` > 0) as BIGINT.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the division has an
    exact result and no floating-point rounding can move a value across a
    boundary.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a TIMESTAMP, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """A TIMESTAMP truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_text(ts: Column | str) -> Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string")


def ntz_as_utc(c: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(c)).cast("timestamp")


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def money(c: Column | str) -> Column:
    """A float rounded to cents as DECIMAL(18,2); NULL for NaN and infinities."""
    c = _col(c)
    return F.when(is_finite(c), F.round(c.cast("double"), 2).try_cast("decimal(18,2)"))


def sum_money(c: Column | str) -> Column:
    """Sum of per-value cent-rounded amounts, as DECIMAL(18,2)."""
    return F.sum(money(c)).cast("decimal(18,2)")


def utf8_bytes(c: Column | str) -> Column:
    """UTF-8 byte length of a string column."""
    return F.octet_length(_col(c)).cast("long")
