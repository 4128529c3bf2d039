"""Neighbourhood recommendation over users' category interests.

Liked ratings (at or above the user's mean) are joined to the catalog's
category arrays; counting categories per user gives sparse interest vectors.
Users whose vectors best match a target's are its neighbours, and a
product's score for the target is the similarity-weighted mean of the
neighbours' liked ratings of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.product_scores import product_scores
from starling.operators.ratings import liked_ratings
from starling.operators.similarity import block_similarity


def liked_product_categories(liked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each liked rating with its product's category array; one catalog row per
    product, so rows never multiply, and unknown products drop out."""
    return liked.join(catalog.select("product_id", "categories"), "product_id").select(
        "user_id", "product_id", "categories"
    )


def user_liked_categories(liked_categories: DataFrame) -> DataFrame:
    """Each user's liked-product category arrays as one sorted list.

    A presentation table: a user's whole list is one row, so the
    recommendation jobs never build it.
    """
    return liked_categories.groupBy("user_id").agg(
        F.sort_array(F.collect_list("categories")).alias("category_lists")
    )


def explode_interests(liked_categories: DataFrame) -> DataFrame:
    """One ``(user_id, category)`` row per element of each liked product's categories."""
    return liked_categories.select("user_id", F.explode("categories").alias("category"))


def user_interest_vectors(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per user and category: how often the category occurs among liked products.

    Liked rows are first counted per ``(user, product)``, so a heavy rater's
    repeated likes cross the catalog join once per product, not once per row.
    """
    liked = liked_ratings(ratings)
    per_product = liked.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    cats = per_product.join(catalog.select("product_id", "categories"), "product_id")
    exploded = cats.select("user_id", F.explode("categories").alias("category"), "m")
    return exploded.groupBy("user_id", "category").agg(F.sum("m").alias("n"))


def target_user_vectors(vectors: DataFrame, targets: DataFrame) -> DataFrame:
    """The vectors of the target users (a table with a ``user_id`` column)."""
    return vectors.join(targets.select("user_id").distinct(), "user_id", "left_semi")


def user_similarity(target_vectors: DataFrame, vectors: DataFrame, metric: str = "overlap") -> DataFrame:
    """Every (target, user) pair with positive similarity; the target itself included."""
    return block_similarity(target_vectors, vectors, metric=metric, k=None)


def nearest_users(
    target_vectors: DataFrame, vectors: DataFrame, k: int = 10, metric: str = "overlap", include_self: bool = True
) -> DataFrame:
    """Each target's ``k`` most similar users, ranked from 1.

    Ranked by similarity rounded to 6 places, then smaller ``neighbor_id``;
    similarity is reported unrounded.  Zero-similarity users carry no weight
    and are omitted.  The target itself is eligible unless ``include_self``
    is false (it is not forced in either way).
    """
    candidates = vectors
    if not include_self:
        top = block_similarity(target_vectors, candidates, metric=metric, k=k + 1)
        top = top.where(F.col("user_id") != F.col("neighbor_id"))
        w = Window.partitionBy("user_id").orderBy(F.col("rank"))
        top = top.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    else:
        top = block_similarity(target_vectors, candidates, metric=metric, k=k)
    return top.select("user_id", "rank", "neighbor_id", "similarity")


def rank_nearest(found: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of several lists of neighbours of each user, ranked as in ``nearest_users``."""
    w = Window.partitionBy("user_id").orderBy(F.round("similarity", 6).desc(), F.col("neighbor_id"))
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def liked_totals(liked: DataFrame) -> DataFrame:
    """Liked ratings summed per ``(user, product)``: the rows a neighbour contributes."""
    return liked.groupBy("user_id", "product_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("rating").alias("rating_min"),
        F.max("rating").alias("rating_max"),
    )


def neighbor_scores(neighbors: DataFrame, liked: DataFrame, catalog: DataFrame, k: int | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Similarity-weighted mean of the neighbours' liked ratings, per target and product.

    ``score = sum(s(v) * r) / sum(s(v))`` over every liked row ``r`` of every
    neighbour ``v``; a neighbour who liked a product twice counts twice.
    Products outside the catalog and zero total weights give no row.

    The result can be nearly as large as all pairs of a target and a product.
    For recommendations, ``k`` asks only for scores that can be among a
    target's ``k`` best, without the (user, product) pairs of ``seen``.
    """
    totals = liked_totals(liked).withColumnRenamed("user_id", "neighbor_id")
    return product_scores(neighbors, totals.join(catalog.select("product_id"), "product_id", "left_semi"), k, seen)


def top_scored(scores: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Each target's ``k`` best products (score rounded to 6 places, then
    smaller id) with catalog names; the score is reported unrounded."""
    w = Window.partitionBy("user_id").orderBy(F.round("score", 6).desc(), F.col("product_id"))
    top = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(catalog.select("product_id", "name"), "product_id").select(
        "user_id", "rank", "product_id", "name", "score"
    )


def neighbor_recommend(scores: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best neighbour-scored products per target, already-rated included."""
    return top_scored(scores, catalog, k)


def neighbor_recommend_unseen(scores: DataFrame, ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """As ``neighbor_recommend``, without products the target has any rating for."""
    targets = scores.select("user_id").distinct()
    seen = ratings.select("user_id", "product_id").join(targets, "user_id", "left_semi")
    unseen = scores.join(seen, ["user_id", "product_id"], "left_anti")
    return top_scored(unseen, catalog, k)


def recommend_by_neighbors(
    ratings: DataFrame, catalog: DataFrame, targets: DataFrame, k_neighbors: int = 10, k: int = 10
) -> dict:
    """The whole neighbourhood pipeline; returns its intermediate tables by name."""
    vectors = user_interest_vectors(ratings, catalog)
    tv = target_user_vectors(vectors, targets)
    neighbors = nearest_users(tv, vectors, k=k_neighbors)
    scores = neighbor_scores(neighbors, liked_ratings(ratings), catalog)
    return {
        "vectors": vectors,
        "neighbors": neighbors,
        "scores": scores,
        "recommendations": neighbor_recommend(scores, catalog, k),
    }


def candidate_pool(vectors: DataFrame, per_category: int = 50) -> DataFrame:
    """Users who rank in the top ``per_category`` of some category by their
    contribution to the overlap similarity, ``n / sqrt(sum of sqrt(n))``.

    The per-category top-k is a window with a group limit, so a category
    shared by most users is cut to ``per_category`` rows on the map side.
    """
    mass = vectors.groupBy("user_id").agg(F.sum(F.sqrt("n")).alias("mb"))
    weighted = vectors.join(mass, "user_id").withColumn("w", F.col("n") / F.sqrt("mb"))
    w = Window.partitionBy("category").orderBy(F.col("w").desc(), F.col("user_id"))
    top = weighted.withColumn("r", F.row_number().over(w)).where(F.col("r") <= per_category)
    return top.select("user_id").distinct()


def usual_neighbors(vectors: DataFrame, k: int = 10, recall: float = 0.95, sample: int = 1000) -> DataFrame:
    """Users (``user_id``) who are among the ``k`` nearest of nearly everyone.

    Heavy raters with broad interests are neighbours of most users, so the
    neighbours of a sample of users serve the others too.  The sample starts
    at about ``sample`` users and grows fourfold until a further user's
    neighbours would be among those already found with a probability of
    ``recall``.  The share of neighbours that were found only once estimates
    the probability that they are not (Good and Turing), so the recall holds
    however many users there are.
    """
    users = vectors.select("user_id").distinct().count()
    share = sample / max(users, 1)
    while True:
        sampled = vectors.where(F.pmod(F.xxhash64("user_id", F.lit("sample")), F.lit(2**30)) < share * 2**30)
        found = nearest_users(sampled, vectors, k).groupBy("neighbor_id").count().checkpoint()
        once, total = found.agg(F.count_if(F.col("count") == 1), F.sum("count")).first()
        if share >= 1 or (total and once <= (1 - recall) * total):
            return found.select(F.col("neighbor_id").alias("user_id"))
        share *= 4


def approx_nearest_users(vectors: DataFrame, k: int = 10, recall: float = 0.95, sample: int = 1000) -> DataFrame:
    """Every user's ``k`` most similar users, approximately.

    Only the users of ``usual_neighbors`` are compared with everyone, and the
    ``k`` strongest users of each category, who give every user as many
    neighbours as an exact search.  Similarities are exact.
    """
    pool = candidate_pool(vectors, k).union(usual_neighbors(vectors, k, recall, sample)).distinct()
    return nearest_users(vectors, vectors.join(pool, "user_id", "left_semi"), k)
