"""Shared helpers for the tests: building feed rows and comparing results."""

from __future__ import annotations

import collections
import math

from starling.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA


def review_rows(spark, rows: list[dict]):
    """A review feed DataFrame from dicts naming some of the 24 columns."""
    full = [tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def norm(v, places: int = 9):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def bag(rows, places: int = 9) -> collections.Counter:
    return collections.Counter(tuple(norm(x, places) for x in r) for r in rows)
