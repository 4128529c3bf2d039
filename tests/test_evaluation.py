"""Model selection, hit rates and strict loading, on small made-up ratings and against brute force."""

import collections
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators import hit_rate, model_selection, ratings
from starling.plans import entrypoints as E
from starling.plans import jobs
from tests.helpers import review_rows


def made_up_ratings(spark, n_users=60, n_products=12):
    rng = np.random.default_rng(3)
    rows = [(u, p, float(rng.integers(1, 6))) for u in range(n_users) for p in rng.choice(n_products, 8, replace=False).tolist()]
    return spark.createDataFrame(rows, "user_id int, product_id int, rating double")


# ------------------------------------------------------------ model selection


def test_the_test_side_has_no_part_in_the_choice(spark):
    split = ratings.train_test_split(ratings.normalize_ratings(made_up_ratings(spark))).checkpoint()
    changed = split.withColumn("normalized", F.when(F.col("side") == "test", F.col("normalized") * 100).otherwise(F.col("normalized"))).checkpoint()
    args = {"ranks": (2, 3), "regularizations": (0.1, 0.3), "num_blocks": 2}
    (first, factors), (second, _) = (model_selection.tune_factor_model(s, **args) for s in (split, changed))
    rows, others = ({(r.rank, r.regularization): r for r in found.collect()} for found in (first, second))
    assert len(rows) == 4 and len({(r.n_valid, r.baseline_rmse) for r in rows.values()}) == 1
    for key, row in rows.items():
        assert row.rmse == pytest.approx(others[key].rmse) and row.chosen == others[key].chosen
        assert (row.test_rmse is not None) == row.chosen
    (chosen,) = [r for r in rows.values() if r.chosen]
    assert chosen.rmse == min(r.rmse for r in rows.values())

    # The error of the chosen model, once more by hand, from the factors that were returned.
    vectors = {(r.kind, r.id): np.array(r.features, dtype=float) for r in factors.collect()}
    assert {len(v) for v in vectors.values()} == {chosen.rank}
    held = [r for r in split.where("side = 'test'").collect() if ("user", r.user_id) in vectors and ("product", r.product_id) in vectors]
    errors = [r.normalized - vectors["user", r.user_id] @ vectors["product", r.product_id] for r in held]
    assert chosen.test_rmse == pytest.approx(math.sqrt(np.mean(np.square(errors))))


def test_equal_errors_choose_the_smaller_rank_then_the_larger_regularization(spark, monkeypatch):
    monkeypatch.setattr(model_selection, "prediction_error", lambda *_: model_selection.Error(1, 0.5, 0.5))
    split = ratings.train_test_split(ratings.normalize_ratings(made_up_ratings(spark, 20)))
    found, _ = model_selection.tune_factor_model(split, ranks=(2, 1), regularizations=(0.1, 0.2), num_blocks=1)
    assert [(r.rank, r.regularization) for r in found.collect() if r.chosen] == [(1, 0.2)]


# ----------------------------------------------------------------- hit rates


def liked(rows):
    """Each user's (product, rating) rows at or above their mean."""
    by_user = collections.defaultdict(list)
    for user, product, rating in rows:
        by_user[user].append((product, rating))
    return {u: [(p, r) for p, r in rs if r >= min(sum(r for _, r in rs) / len(rs), max(r for _, r in rs))] for u, rs in by_user.items()}


def lists_by_hand(rows, categories, users):
    """The ten best unseen products of each user by neighbours and by popularity, computed over all pairs."""
    likes = liked(rows)
    vectors = {u: collections.Counter(c for p, _ in rs if p in categories for c in categories[p]) for u, rs in likes.items()}
    vectors = {u: v for u, v in vectors.items() if v}
    seen, counts = collections.defaultdict(set), collections.Counter()
    for u, p, _ in rows:
        seen[u].add(p)
        counts[p] += p in categories
    by_neighbours, by_count = {}, {}
    for u in users:
        by_count[u] = [p for p in sorted(counts, key=lambda p: (-counts[p], p)) if counts[p] and p not in seen[u]][:10]
        near = []
        for v, b in vectors.items():
            common = [c for c in vectors.get(u, ()) if c in b]
            if common:
                similarity = sum(vectors[u][c] * b[c] for c in common) / math.sqrt(sum(math.sqrt(vectors[u][c]) for c in common) * sum(map(math.sqrt, b.values())))
                near.append((-math.floor(similarity * 1e6 + 0.5), v, similarity))
        total, weight = collections.Counter(), collections.Counter()
        for _, v, similarity in sorted(near)[:10]:
            for p, r in likes[v]:
                if p in categories:
                    total[p] += similarity * r
                    weight[p] += similarity
        unseen = [(-math.floor(total[p] / weight[p] * 1e6 + 0.5), p) for p in total if p not in seen[u]]
        by_neighbours[u] = [p for _, p in sorted(unseen)[:10]]
    return by_neighbours, by_count


def test_hit_rates_equal_those_computed_by_hand(spark, data_root):
    path = f"{data_root}/sf0.01"
    new, everything, catalog = E.ingest_new_ratings(spark, path), E.append_ratings(spark, path), E.load_products(spark, path)
    answers = collections.defaultdict(list)
    for r in new.collect():
        answers[r.user_id].append((-r.rating, r.product_id))
    hidden = {u: min(rs)[1] for u, rs in answers.items() if len(rs) >= 2}
    remaining = [tuple(r) for r in everything.select("user_id", "product_id", "rating").collect() if hidden.get(r.user_id) != r.product_id]
    lists = lists_by_hand(remaining, {r.product_id: r.categories for r in catalog.collect()}, hidden)
    found = {r.method: r for r in hit_rate.recommendation_hit_rate(everything, new, catalog).collect()}
    assert set(found) == {"neighbor", "als", "popular"}
    for method, listed in zip(("neighbor", "popular"), lists):
        ranks = [listed[u].index(p) + 1 for u, p in hidden.items() if p in listed[u]]
        row = found[method]
        assert (row.n_users, row.n_hits) == (len(hidden), len(ranks)) and len(ranks) > 0
        assert row.hit_rate == pytest.approx(len(ranks) / len(hidden)) and row.reciprocal_rank == pytest.approx(sum(1 / r for r in ranks) / len(hidden))


def test_hit_rates_without_users_are_null(spark):
    rows = made_up_ratings(spark, 5)
    catalog = spark.createDataFrame([(1, "n", ["c"])], "product_id int, name string, categories array<string>")
    one_each = spark.createDataFrame([(1, 2, 5.0), (2, 2, 5.0)], rows.schema)
    found = hit_rate.recommendation_hit_rate(rows, one_each, catalog).collect()
    assert sorted(tuple(r) for r in found) == [(m, 0, 0, None, None) for m in ("als", "neighbor", "popular")]


# -------------------------------------------------------------- strict loads


def test_a_strict_load_publishes_all_ratings_or_none(spark):
    good = [{"id": "u1", "asins": "A1", "review_rating": "5"}] * 3
    run = jobs.Run(spark, tempfile.mkdtemp(prefix="starling-strict-"), "r1")
    with pytest.raises(jobs.UnusableReview) as error:
        jobs.load_ratings_strict(run, review_rows(spark, [*good, {"id": "u1", "asins": "A1", "review_rating": "five"}]))
    assert error.value.reason == "not a number" and not run.done("strict_ratings")
    assert jobs.load_ratings_strict(run, review_rows(spark, good)).count() == 3 and run.done("strict_ratings")
    empty = jobs.Run(spark, tempfile.mkdtemp(prefix="starling-strict-"), "r1")
    assert jobs.load_ratings_strict(empty, review_rows(spark, [])).count() == 0
