"""Every published table computes on the odd rows: nulls, repeated rows, repeated keys."""

import inspect

import pytest

from starling.plans import entrypoints as E

QUERIES = [
    fn for name, fn in inspect.getmembers(E, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == E.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and fn.__annotations__.get("return") == "DataFrame"
]


MAY_BE_EMPTY = {"key_collisions"}


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_runs_on_odd_rows(spark, data_root, query):
    df = query(spark, f"{data_root}/odd")
    assert df.columns and len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert rows or query.__name__ in MAY_BE_EMPTY
