"""Physical plans keep the properties that matter on large inputs."""

import pytest

from starling.plans import entrypoints as E
from tests.helpers import bag

CORE = [
    E.load_ratings, E.review_quarantine, E.catalog, E.surrogate_keys, E.normalize_ratings, E.liked_ratings,
    E.most_rated_products, E.attach_product_names, E.ingest_new_ratings, E.train_test_split,
    E.user_interest_vectors, E.liked_product_categories,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_no_python_udf_or_cartesian_product(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(E.load_ratings(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:string,asins:string,review_rating:string>" in plan


def test_user_statistics_are_aggregated_not_windowed(spark, data_root):
    plan = _plan(E.normalize_ratings(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan
    assert "partial_avg" in plan


def test_top_k_is_a_bounded_sort(spark, data_root):
    plan = _plan(E.most_rated_products(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [E.normalize_ratings, E.user_interest_vectors, E.attach_product_names],
                         ids=["normalize_ratings", "user_interest_vectors", "attach_product_names"])
def test_same_rows_without_broadcast_joins(spark, data_root, query):
    path = f"{data_root}/sf0.01"
    expected = bag(query(spark, path).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        got = bag(query(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == expected


def test_same_rows_with_other_partitionings(spark, data_root):
    path = f"{data_root}/sf0.01"
    expected = bag(E.user_interest_vectors(spark, path).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = bag(E.user_interest_vectors(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected


def test_scale_settings_grow_with_input():
    from starling.session import scale_settings

    small = scale_settings(10 * 1024**3)
    large = scale_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert int(scale_settings(1024**4)["spark.sql.shuffle.partitions"]) == 4096
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_a_heavy_user_is_spread_when_statistics_are_joined(spark, data_root):
    from starling.operators import ratings

    rows = E.load_ratings(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for joined in (ratings.normalize_ratings(rows), ratings.liked_ratings(rows)):
            assert "hashpartitioning(user_id" in _plan(joined) and "_part" in _plan(joined).split("SortMergeJoin")[1].split("\n")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
