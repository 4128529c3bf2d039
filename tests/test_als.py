"""ALS invariants, checked against brute force on the fitted factors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators import als, onboarding, ratings
from starling.plans import entrypoints as E


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    path = f"{data_root}/sf0.001"
    split = ratings.train_test_split(E.normalized_with_new_users(spark, path)).cache()
    model = als.fit_als(split.where(F.col("side") == "train"))
    factors = als.factor_table(model).cache()
    return path, split, model, factors


def _vectors(factors, kind):
    return {r.id: np.array(r.features, dtype=np.float64) for r in factors.where(F.col("kind") == kind).collect()}


def test_factors_have_rank_four_and_are_finite(fitted):
    _, split, _, factors = fitted
    rows = factors.collect()
    assert all(len(r.features) == 4 and np.all(np.isfinite(r.features)) for r in rows)
    train = split.where(F.col("side") == "train")
    assert factors.where(F.col("kind") == "user").count() == train.select("user_id").distinct().count()


def test_split_is_by_pair_and_reproducible(fitted, spark):
    _, split, _, _ = fitted
    sides = split.groupBy("user_id", "product_id").agg(F.countDistinct("side").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    again = ratings.train_test_split(split.drop("side").repartition(3))
    assert again.exceptAll(split).count() == 0


def test_predictions_are_dot_products_and_unknown_keys_drop(fitted, spark):
    _, split, _, factors = fitted
    users, items = _vectors(factors, "user"), _vectors(factors, "product")
    pairs = als.scoring_pairs(split)
    unknown = spark.createDataFrame([(123456789, next(iter(items)))], "user_id int, product_id int")
    preds = als.predict_pairs(pairs.unionByName(unknown), factors).collect()
    assert all(p.user_id != 123456789 for p in preds)
    for p in preds:
        assert p.prediction == pytest.approx(float(users[p.user_id] @ items[p.product_id]), rel=1e-12, abs=1e-12)


def test_comparison_keeps_repeated_pairs_once_each(fitted):
    _, split, _, factors = fitted
    preds = als.predict_pairs(als.scoring_pairs(split), factors)
    comparison = als.actual_vs_predicted(split, preds)
    test_rows = split.where(F.col("side") == "test").join(preds.select("user_id", "product_id"), ["user_id", "product_id"])
    assert comparison.count() == test_rows.count()


def test_recommendations_match_brute_force(fitted, spark):
    path, split, model, factors = fitted
    users, items = _vectors(factors, "user"), _vectors(factors, "product")
    targets = onboarding.ingest_new_ratings(E.feed.prompts(spark, path), E.feed.answers(spark, path))
    recs = als.recommend_for_users(factors, targets, k=10).collect()
    assert recs
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        scores = mat @ users[u]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(ids))
        for r in rows:
            assert r.score == pytest.approx(float(users[u] @ items[r.product_id]), rel=1e-12, abs=1e-12)
        tenth = rows[-1].score
        returned = {r.product_id for r in rows}
        assert all(s <= tenth + 1e-6 for pid, s in zip(ids, scores) if pid not in returned)


def test_unseen_recommendations_exclude_training_products(fitted, spark):
    path, split, model, factors = fitted
    train = split.where(F.col("side") == "train")
    targets = onboarding.ingest_new_ratings(E.feed.prompts(spark, path), E.feed.answers(spark, path))
    recs = als.recommend_for_users(factors, targets, k=10, exclude=train)
    assert recs.join(train, ["user_id", "product_id"], "left_semi").count() == 0


def test_holdout_rmse_matches_numpy(fitted):
    _, split, _, factors = fitted
    comparison = als.actual_vs_predicted(split, als.predict_pairs(als.scoring_pairs(split), factors))
    rows = comparison.collect()
    actual = np.array([r.actual for r in rows])
    pred = np.array([r.prediction for r in rows])
    got = als.holdout_rmse(comparison).first()
    assert got.n_test == len(rows)
    assert got.rmse == pytest.approx(float(np.sqrt(np.mean((actual - pred) ** 2))), rel=1e-9)
    assert got.baseline_rmse == pytest.approx(float(np.sqrt(np.mean((actual - 1.0) ** 2))), rel=1e-9)


def test_all_user_recommendations_match_brute_force(fitted):
    _, _, model, factors = fitted
    users, items = _vectors(factors, "user"), _vectors(factors, "product")
    recs = als.recommend_for_users(factors, k=10).collect()
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    seen = {}
    for r in recs:
        seen.setdefault(r.user_id, []).append(r)
    assert set(seen) == set(users)
    for u, rows in seen.items():
        assert sorted(r.rank for r in rows) == list(range(1, min(10, len(ids)) + 1))
        scores = mat @ users[u]
        best = np.sort(scores)[::-1][: len(rows)]
        got = sorted((r.score for r in rows), reverse=True)
        assert np.allclose(got, best, rtol=0, atol=1e-6)


def test_fold_in_solves_the_user_step(spark, fitted):
    from starling.operators.fold_in import fold_in_users

    _, split, _, factors = fitted
    items = factors.where(F.col("kind") == "product").select(F.col("id").alias("product_id"), "features")
    train = split.where(F.col("side") == "train").select("user_id", "product_id", "normalized")
    some = train.select("user_id").distinct().orderBy("user_id").limit(5)
    rows = train.join(some, "user_id", "left_semi").cache()
    folded = {r.user_id: np.array(r.features) for r in fold_in_users(rows, items).collect()}
    item_vec = {r.product_id: np.array(r.features, dtype=np.float64) for r in items.collect()}
    by_user = {}
    for r in rows.collect():
        if r.product_id in item_vec:
            by_user.setdefault(r.user_id, []).append((item_vec[r.product_id], r.normalized))
    for u, obs in by_user.items():
        y = np.stack([o[0] for o in obs])
        b = np.array([o[1] for o in obs])
        x = np.linalg.solve(y.T @ y + 0.01 * len(obs) * np.eye(4), y.T @ b)
        assert np.allclose(folded[u], x, rtol=1e-4, atol=1e-5)


def test_blocked_top_products_match_brute_force(spark):
    from starling.operators.fold_in import top_products_by_dot

    rng = np.random.default_rng(7)
    users = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(30)]
    # Made-up product factors; products 100 and 101 share a vector to test ties.
    items = [(100 + j, [float(x) for x in rng.normal(size=4)]) for j in range(60)]
    items[1] = (101, items[0][1])
    u = spark.createDataFrame(users, "user_id int, features array<float>")
    i = spark.createDataFrame(items, "product_id int, features array<float>")
    got = top_products_by_dot(u, i, k=5, block_rows=16, product_rows=16).collect()
    imat = np.array([np.float32(v) for _, v in items], dtype=np.float64)
    ids = np.array([p for p, _ in items])
    for uid, vec in users:
        scores = imat @ np.array(np.float32(vec), dtype=np.float64)
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))[:5]
        mine = sorted((r for r in got if r.user_id == uid), key=lambda r: r.rank)
        assert [r.product_id for r in mine] == [int(ids[j]) for j in order]


def test_compare_lists_matches_python(spark):
    from starling.operators.als import compare_lists

    # Made-up lists: user 1 shares two products, user 2 has no neighbour list,
    # user 3 has no lists at all.
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id int")
    a = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10)], "user_id int, product_id int")
    b = spark.createDataFrame([(1, 11), (1, 12), (1, 13), (1, 14)], "user_id int, product_id int")
    got = {r.user_id: (r.n_als, r.n_neighbor, r.n_common, r.jaccard) for r in compare_lists(users, a, b).collect()}
    assert got[1] == (3, 4, 2, pytest.approx(2 / 5))
    assert got[2] == (1, 0, 0, 0.0)
    assert got[3] == (0, 0, 0, None)


def test_unseen_lists_are_full_when_enough_products_remain(fitted, spark):
    path, split, model, factors = fitted
    train = split.where(F.col("side") == "train")
    targets = onboarding.ingest_new_ratings(E.feed.prompts(spark, path), E.feed.answers(spark, path))
    recs = als.recommend_for_users(factors, targets, k=10, exclude=train).collect()
    n_items = factors.where(F.col("kind") == "product").count()
    seen = {}
    for r in train.select("user_id", "product_id").distinct().collect():
        seen.setdefault(r.user_id, set()).add(r.product_id)
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r)
    assert per_user
    for u, rows in per_user.items():
        assert len(rows) == min(10, n_items - len(seen.get(u, set())))
        assert not {r.product_id for r in rows} & seen.get(u, set())


def test_equal_products_rank_by_smaller_id(spark):
    from starling.operators.fold_in import top_products_by_dot

    users = spark.createDataFrame([(1, [0.3, 0.1, 0.7, 0.9])], "user_id int, features array<float>")
    items = spark.createDataFrame([(1000 + i, [0.1, 0.2, 0.3, 0.7]) for i in range(60)], "product_id int, features array<float>")
    seen = spark.createDataFrame([(1, 1001), (2, 1000)], "user_id int, product_id int")
    top = lambda **args: [r.product_id for r in top_products_by_dot(users, items, k=4, block_rows=16, product_rows=16, **args).orderBy("rank").collect()]
    assert top() == [1000, 1001, 1002, 1003]
    assert top(seen=seen) == [1000, 1002, 1003, 1004]


def test_planted_pattern_is_recovered_for_several_block_counts(spark, data_root):
    from starling.operators import ingest
    from starling.sources import read_reviews

    rows = ingest.load_ratings(read_reviews(spark, f"{data_root}/sf0.01/reviews.parquet"))
    for blocks in (4, 10):
        row = als.planted_quality(rows, num_blocks=blocks).first()
        assert row.n_eval >= 100 and row.rmse < 0.2
