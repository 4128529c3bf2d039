"""Measure recommenders by what they bring back: hide each new user's favourite product and look for it in their lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators import als, neighbors, onboarding
from starling.operators.fold_in import top_products_by_dot
from starling.operators.ratings import liked_ratings, normalize_ratings


def favourites(new_ratings: DataFrame) -> DataFrame:
    """The product that each user with two ratings or more rated highest; ties go to the smaller id."""
    best = F.max_by("product_id", F.struct("rating", -F.col("product_id").cast("long")))
    return new_ratings.groupBy("user_id").agg(best.alias("product_id"), F.count("*").alias("n")).where(F.col("n") >= 2).drop("n")


def most_rated_unseen(ratings: DataFrame, catalog: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most ratings that each user hasn't rated; ties go to the smaller id."""
    counts = onboarding.product_rating_counts(ratings).join(catalog.select("product_id"), "product_id", "left_semi")
    # A product's only factor is its count, so the factor search finds the most rated ones.
    products = counts.select("product_id", F.array(F.col("n_ratings").cast("double")).alias("features"))
    return top_products_by_dot(users.select("user_id", F.array(F.lit(1.0)).alias("features")), products, k=k, seen=ratings)


def recommended_lists(ratings: DataFrame, catalog: DataFrame, users: DataFrame, k: int = 10, seed: int = 42, num_blocks: int | None = None) -> dict[str, DataFrame]:
    """Up to ``k`` catalog products that each of ``users`` hasn't rated (``user_id``, ``rank``, ``product_id``), by each recommender."""
    vectors = neighbors.user_interest_vectors(ratings, catalog)
    nearest = neighbors.nearest_users(neighbors.target_user_vectors(vectors, users), vectors)
    seen = ratings.select("user_id", "product_id").join(users, "user_id", "left_semi")
    scores = neighbors.neighbor_scores(nearest, liked_ratings(ratings), catalog, k, seen)
    factors = als.factor_table(als.fit_als(normalize_ratings(ratings), seed=seed, num_blocks=num_blocks))
    known = catalog.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"))
    listable = factors.where("kind = 'user'").unionByName(factors.join(known, ["kind", "id"], "left_semi"))
    return {
        "neighbor": neighbors.neighbor_recommend_unseen(scores, ratings, catalog, k),
        "als": als.recommend_for_users(listable, users, k=k, exclude=seen),
        "popular": most_rated_unseen(ratings, catalog, users, k),
    }


def recommendation_hit_rate(ratings: DataFrame, new_ratings: DataFrame, catalog: DataFrame, k: int = 10, seed: int = 42, num_blocks: int | None = None) -> DataFrame:
    """How often each recommender lists a product that was hidden from it.

    ``ratings`` holds all ratings, ``new_ratings`` those that new users gave
    when they joined.  Every such user's favourite is hidden (see
    ``favourites``), all at once, and each recommender works with what remains.

    Returns one row for each ``method``: ``n_users`` (users with a hidden
    product), ``n_hits`` (those whose list holds it), ``hit_rate`` and
    ``reciprocal_rank`` (the mean of 1 / rank, 0 where the list lacks it).
    The last two are null without users.
    """
    hidden = favourites(new_ratings).checkpoint()
    remaining = ratings.join(hidden, ["user_id", "product_id"], "left_anti").checkpoint()
    n_users = hidden.count()
    if n_users:
        lists = recommended_lists(remaining, catalog, hidden.select("user_id"), k, seed, num_blocks)
    else:
        lists = {method: remaining.select("user_id", F.lit(1).alias("rank"), "product_id").limit(0) for method in ("neighbor", "als", "popular")}
    rates = None
    for method, listed in lists.items():
        hits = listed.join(hidden, ["user_id", "product_id"]).agg(F.count("*").alias("n_hits"), F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0)).alias("ranks"))
        users = F.lit(n_users).cast("long")
        row = hits.select(F.lit(method).alias("method"), users.alias("n_users"), "n_hits", F.try_divide("n_hits", users).alias("hit_rate"), F.try_divide("ranks", users).alias("reciprocal_rank"))
        rates = row if rates is None else rates.unionByName(row)
    return rates
