"""Parsing of the feed's free-text fields: categories, star ratings, answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end of the text: Java's $ would also match
# before a final line break.
# Java's String.trim() removes every character from U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A plain decimal literal: sign, ASCII digits with an optional fraction, exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Java's spellings of the non-finite doubles.
_NON_FINITE = r"^[+-]?(NaN|Infinity)\z"
# A whole number: optional sign and ASCII digits only.
_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(col: Column | str) -> Column:
    """Trim characters U+0000..U+0020 from both ends, as Java's ``trim``."""
    return F.regexp_replace(_col(col), _EDGE_CONTROL, "")


def split_categories(col: Column | str) -> Column:
    """Split a comma list the way Java's ``String.split(",")`` does.

    Items are kept exactly as written (no trimming), inner empty items stay,
    and all trailing empty items are dropped, so ``",,"`` gives ``[]`` and
    ``""`` gives ``[""]``.
    """
    c = _col(col)
    stripped = F.regexp_replace(c, r",+\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c.rlike(r"^,+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def rating_check(col: Column | str) -> Column:
    """Parse star-rating text; returns ``struct<rating: double, reason: string>``.

    Accepted: after trimming, a finite decimal literal (no range check).
    Reasons otherwise: ``missing``, ``not a number`` or ``not finite``.
    """
    c = _col(col)
    t = trim_control(c)
    value = t.try_cast("double")
    is_decimal = t.rlike(_DECIMAL)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    reason = (
        F.when(c.isNull(), F.lit("missing"))
        .when(t.rlike(_NON_FINITE), F.lit("not finite"))
        .when(~is_decimal, F.lit("not a number"))
        .when(~finite, F.lit("not finite"))
    )
    rating = F.when(reason.isNull(), value)
    return F.struct(rating.alias("rating"), reason.alias("reason"))


def answer_check(col: Column | str) -> Column:
    """Validate a typed onboarding answer; ``struct<rating: int, reason: string>``.

    Valid: after trimming, an optional sign and ASCII digits whose value is 1
    to 5 (so ``+5`` and ``04`` pass).  Reasons: ``missing``,
    ``not an integer``, ``out of range``.
    """
    c = _col(col)
    t = trim_control(c)
    is_int = t.rlike(_INTEGER)
    # Leading zeros carry no value; more than one significant digit is > 5.
    digits = F.regexp_replace(t, r"^[+-]?0*", "")
    negative = t.startswith("-")
    small = F.when(is_int & (F.length(digits) <= 1), F.coalesce(digits.try_cast("int"), F.lit(0)))
    in_range = small.isNotNull() & ~negative & small.between(1, 5)
    reason = (
        F.when(c.isNull(), F.lit("missing"))
        .when(~is_int, F.lit("not an integer"))
        .when(~in_range, F.lit("out of range"))
    )
    return F.struct(F.when(reason.isNull(), small).alias("rating"), reason.alias("reason"))
