"""Matrix-factorization recommendation with Spark ML's ALS.

Training is explicit-feedback ALS on the normalized ratings (rank 4, 10
iterations, regularization 0.01 scaled by each user's and product's rating
count, as Spark's ALS does).  Scores are always recomputed in double
precision from the fitted float factors, so every published score is exactly
the dot product of the published factor vectors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.fold_in import top_products_by_dot
from starling.operators.ratings import pair_fraction


def fit_als(
    train: DataFrame,
    target: str = "normalized",
    rank: int = 4,
    max_iter: int = 10,
    reg: float = 0.01,
    seed: int = 42,
    num_blocks: int | None = None,
    nonnegative: bool = True,
) -> ALSModel:
    """Fit explicit-feedback ALS on ``user_id, product_id, <target>`` rows (duplicates kept).

    ``nonnegative`` constrains the factors to be non-negative, which ratings
    are too and which keeps sparse users from being over-fitted as much.
    ``num_blocks`` sets Spark's user and item block counts (default: the
    session's parallelism, at least 10), so the fit spreads over the cluster.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id",
        itemCol="product_id",
        ratingCol=target,
        implicitPrefs=False,
        nonnegative=nonnegative,
        coldStartStrategy="drop",
        seed=seed,
    )
    num_blocks = num_blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    rows = train.where(F.col(target).isNotNull()).select("user_id", "product_id", F.col(target).cast("double"))
    return als.fit(rows)


def factor_table(model: ALSModel) -> DataFrame:
    """``kind, id, features``: one row per trained user and product."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("product").alias("kind"), "id", "features")
    return users.unionByName(items)


def dot(u: Column, v: Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    products = F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _sides(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = factors.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = factors.where(F.col("kind") == "product").select(
        F.col("id").alias("product_id"), F.col("features").alias("pf")
    )
    return users, items


def scoring_pairs(split: DataFrame) -> DataFrame:
    """Distinct held-out ``(user_id, product_id)`` pairs, without ratings."""
    return split.where(F.col("side") == "test").select("user_id", "product_id").distinct()


def predict_pairs(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Score pairs by the factor dot product; unknown users or products drop out."""
    users, items = _sides(factors)
    return (
        pairs.join(users, "user_id")
        .join(items, "product_id")
        .select("user_id", "product_id", dot(F.col("uf"), F.col("pf")).alias("prediction"))
    )


def actual_vs_predicted(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """Held-out rows beside their pair's prediction; a pair held out m times gives m rows."""
    test = split.where(F.col("side") == "test").select("user_id", "product_id", F.col("normalized").alias("actual"))
    return test.join(predictions, ["user_id", "product_id"]).select("user_id", "product_id", "actual", "prediction")


def holdout_rmse(comparison: DataFrame) -> DataFrame:
    """``n_test``, the model's RMSE, and the RMSE of always predicting 1.0."""
    return comparison.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.lit(1.0), 2))).alias("baseline_rmse"),
    )


def recommend_for_users(
    factors: DataFrame, targets: DataFrame | None = None, k: int = 10, exclude: DataFrame | None = None
) -> DataFrame:
    """Top ``k`` products by factor score for each target user with factors (all users by default).

    Every product is ranked by its double-precision score, ties by smaller
    product id.  ``exclude`` (rows of ``user_id, product_id`` already seen)
    leaves a user's own seen products out.
    """
    users, items = _sides(factors)
    if targets is not None:
        users = users.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    return top_products_by_dot(
        users.withColumnRenamed("uf", "features"), items.withColumnRenamed("pf", "features"), k=k, seen=exclude
    )


def enrich_recommendations(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog name and categories; products missing from the catalog drop out."""
    return recs.join(catalog.select("product_id", "name", "categories"), "product_id").select(
        "user_id", "rank", "product_id", "score", "name", "categories"
    )


def planted_ratings(ratings: DataFrame) -> DataFrame:
    """A rank-2 rating pattern on the real rating pairs, for checking ALS recovery:
    ``(1 + u mod 3)(1 + p mod 4)/3 + 1`` with non-negative remainders."""
    pairs = ratings.select("user_id", "product_id").distinct()
    planted = (1 + F.pmod("user_id", F.lit(3))) * (1 + F.pmod("product_id", F.lit(4))) / 3.0 + 1
    return pairs.withColumn("planted", planted.cast("double"))


def planted_quality(
    ratings: DataFrame, seed: int = 42, min_support: int = 5, max_iter: int = 30, **als_args
) -> DataFrame:
    """Fit ALS to the planted pattern (80/20 by pair, as ``train_test_split``) and
    report the held-out RMSE over pairs whose user and product each have at
    least ``min_support`` training pairs.  Ten iterations from a random start
    often don't settle on the pattern, so the fit runs ``max_iter`` of them."""
    # Checkpointed: the split, the fit and the evaluation all read it.
    planted = planted_ratings(ratings).checkpoint()
    side = pair_fraction(seed, "user_id", "product_id") < 0.8
    train = planted.where(side)
    test = planted.where(~side)
    model = fit_als(train, target="planted", seed=seed, max_iter=max_iter, **als_args)
    factors = factor_table(model)
    users = train.groupBy("user_id").count().where(F.col("count") >= min_support).select("user_id")
    items = train.groupBy("product_id").count().where(F.col("count") >= min_support).select("product_id")
    evaluated = test.join(users, "user_id", "left_semi").join(items, "product_id", "left_semi")
    predicted = predict_pairs(evaluated.select("user_id", "product_id"), factors)
    joined = evaluated.join(predicted, ["user_id", "product_id"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_eval"),
        F.sqrt(F.avg(F.pow(F.col("planted") - F.col("prediction"), 2))).alias("rmse"),
    )


def compare_lists(users: DataFrame, als_recs: DataFrame, neighbor_recs: DataFrame) -> DataFrame:
    """Per user: list sizes, products in both lists, and their Jaccard index."""
    a = als_recs.select("user_id", "product_id").distinct()
    b = neighbor_recs.select("user_id", "product_id").distinct()
    n_a = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_als"))
    n_b = b.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_neighbor"))
    common = a.join(b, ["user_id", "product_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_common"))
    joined = (
        users.select("user_id").distinct()
        .join(n_a, "user_id", "left")
        .join(n_b, "user_id", "left")
        .join(common, "user_id", "left")
        .fillna(0, ["n_als", "n_neighbor", "n_common"])
    )
    union = F.col("n_als") + F.col("n_neighbor") - F.col("n_common")
    return joined.select(
        "user_id",
        "n_als",
        "n_neighbor",
        "n_common",
        F.when(union > 0, F.col("n_common") / union).alias("jaccard"),
    )
