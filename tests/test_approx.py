"""The approximate operators stay within their stated error against exact results."""

from pyspark.sql import functions as F

from starling.operators import neighbors, onboarding
from starling.plans import entrypoints as E


def test_approx_counts_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.1"
    ratings = E.load_ratings(spark, path).cache()
    n = ratings.count()
    exact = {r.product_id: r.n_ratings for r in onboarding.product_rating_counts(ratings).collect()}
    # A small summary forces the decrement steps to happen.
    approx = {r.product_id: r.est for r in
              onboarding.approx_most_rated_products(ratings.repartition(5), n=10, counters=12).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    bound = n / 13
    assert len(approx) == 10
    for pid, est in approx.items():
        assert exact[pid] - bound <= est <= exact[pid]
        assert exact[pid] >= tenth - 2 * bound
    assert all(pid in approx for pid, c in exact.items() if c > tenth + 2 * bound)


def test_approx_neighbours_recall_and_exact_scores(spark, data_root):
    path = f"{data_root}/sf0.1"
    run = E._neighbor_run(spark, path)
    vectors = run.read("interest_vectors")
    exact = E.all_users_nearest(spark, path).cache()
    approx = neighbors.approx_nearest_users(vectors, k=10, sample=200).cache()
    # The users compared with everyone are a small share of all.
    pool = neighbors.candidate_pool(vectors, 10).union(neighbors.usual_neighbors(vectors, sample=200)).distinct().count()
    assert pool < vectors.select("user_id").distinct().count() / 3
    pairs = approx.join(
        exact.select("user_id", "neighbor_id", F.col("similarity").alias("s")), ["user_id", "neighbor_id"]
    )
    assert pairs.where(F.abs(F.col("similarity") - F.col("s")) > 1e-9 * F.abs(F.col("s"))).count() == 0
    per_user = exact.groupBy("user_id").agg(F.count("*").alias("n"))
    hits = pairs.groupBy("user_id").agg(F.count("*").alias("h"))
    recall = per_user.join(hits, "user_id", "left").fillna(0).select(F.avg(F.col("h") / F.col("n"))).first()[0]
    assert recall >= 0.9
    counts = approx.groupBy("user_id").agg(F.count("*").alias("m")).join(per_user, "user_id", "right").fillna(0)
    assert counts.where(F.col("m") != F.col("n")).count() == 0
