"""Product scores against a direct loop, on made-up likes with one neighbour whom all users share."""

import random

import pytest
from pyspark.sql import functions as F

from starling.operators import neighbors


@pytest.fixture(scope="module")
def given(spark):
    rng = random.Random(5)
    lists = [(u, v, rng.choice([0.5, 1.25, 2.0])) for u in range(40) for v in {900, u, *rng.sample(range(40), 3)}]
    liked = [(v, p, float(rng.randint(3, 5))) for v in range(40) for p in rng.sample(range(100), 4)] + [(900, p, float(rng.randint(3, 5))) for p in range(90)] * 2
    return lists, liked, spark.createDataFrame(lists, "user_id int, neighbor_id int, similarity double"), spark.createDataFrame(liked, "user_id int, product_id int, rating double")


def _direct(lists, liked):
    sums = {}
    for user, neighbor, weight in lists:
        for other, product, rating in liked:
            if other == neighbor:
                num, den, n = sums.get((user, product), (0, 0, 0))
                sums[user, product] = num + weight * rating, den + weight, n + 1
    return {pair: (num / den, n) for pair, (num, den, n) in sums.items()}


def _totals(liked):
    return neighbors.liked_totals(liked).withColumnRenamed("user_id", "neighbor_id")


def test_the_best_unseen_products_are_kept(spark, given):
    lists, liked, near, likes = given
    catalog = spark.range(95).select(F.col("id").cast("int").alias("product_id"), F.lit("name").alias("name"))
    seen = {(user, product) for user in range(40) for product in range(user % 5, 100, 5)}
    rated = spark.createDataFrame(sorted(seen), "user_id int, product_id int")
    scores = neighbors.neighbor_scores(near, likes, catalog, k=6, seen=rated)
    found = {(r.user_id, r["rank"]): r.product_id for r in neighbors.neighbor_recommend_unseen(scores, rated, catalog, k=6).collect()}
    expected = {}
    for (user, product), (score, _) in _direct(lists, liked).items():
        if product < 95 and (user, product) not in seen:
            expected.setdefault(user, []).append((-round(score, 6), product))
    assert found == {(user, i + 1): product for user, best in expected.items() for i, (_, product) in enumerate(sorted(best)[:6])}


def test_pairs_of_user_and_product_are_not_shuffled(spark, given):
    _, _, near, likes = given
    scores = neighbors.neighbor_scores(near, likes, likes.select("product_id").distinct())
    after_scoring = scores._jdf.queryExecution().executedPlan().toString().split("InPandas")[0]
    assert "Exchange" not in after_scoring and "Join" not in after_scoring
