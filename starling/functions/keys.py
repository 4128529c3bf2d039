"""Surrogate integer keys for user and product key texts.

The project identifies users and products by the Java ``String.hashCode`` of
their key text: start at 0 and for every UTF-16 code unit ``c`` take
``h = 31 * h + c`` modulo 2^32, then read ``h`` as a signed 32-bit integer.
Spark's own ``hash`` (Murmur3) gives other values, and ``java_method`` is
non-deterministic to the optimizer, so the fold is written as a SQL
higher-order function: deterministic, null-preserving and overflow-free under
ANSI mode because it stays below 2^37 in a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 4294967296  # 2^32
_SIGN = 2147483648  # 2^31


def java_string_hash(col: Column | str) -> Column:
    """Java ``String.hashCode`` of a string column, as ``int``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    # UTF-16 code units, four hex digits each, in order.
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % _MOD,
        lambda h: F.when(h >= _SIGN, h - _MOD).otherwise(h),
    )
    return F.when(c.isNotNull(), folded.cast("int"))
