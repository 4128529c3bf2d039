"""Rating-table operators: per-user statistics, normalization, liked ratings, splits.

Per-user statistics are computed with a grouped aggregate (partial
aggregation on the map side) and joined back on ``user_id``, rather than with
a window partitioned by user: a shared account holding a large share of all
rows then never lands whole in one task.  The join spreads each user's ratings over
``SPREAD`` parts by product, and repeats the user's one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Parts that one user's ratings are spread over when joined to the user's statistics.
SPREAD = 16


def with_user_row(ratings: DataFrame, per_user: DataFrame) -> DataFrame:
    """Join ratings to a table of one row per user, without gathering a heavy user's ratings in one task."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>"))
    part = F.pmod(F.xxhash64("product_id"), F.lit(SPREAD))
    return ratings.withColumn("_part", part).join(per_user.withColumn("_part", parts), ["user_id", "_part"]).drop("_part")


def user_stats(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, mean_rating, max_rating`` over all of a user's rows."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Each user's row count and arithmetic mean rating, duplicates included."""
    return user_stats(ratings).select("user_id", "n_ratings", "mean_rating")


def user_rating_history(ratings: DataFrame) -> DataFrame:
    """Each user's mean with the full sorted list of their ratings.

    This is a presentation table: a user's whole history is one row, so the
    recommendation jobs never build it.
    """
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"),
        F.sort_array(F.collect_list(F.struct("product_id", "rating"))).alias("history"),
    )


def normalize_ratings(ratings: DataFrame) -> DataFrame:
    """Divide every rating by its user's mean (not centered); a zero mean gives null."""
    means = user_stats(ratings).select("user_id", "mean_rating")
    return with_user_row(ratings, means).select(
        "user_id",
        "product_id",
        "rating",
        F.try_divide(F.col("rating"), F.col("mean_rating")).alias("normalized"),
    )


def liked_ratings(ratings: DataFrame) -> DataFrame:
    """Keep each user's raw ratings at or above their arithmetic mean.

    The threshold is capped at the user's maximum so that floating-point
    rounding of the mean can never drop a user's best ratings: every user
    keeps at least one row, and a user whose ratings are all equal keeps all.
    """
    stats = user_stats(ratings).select(
        "user_id", F.least("mean_rating", "max_rating").alias("threshold")
    )
    return (
        with_user_row(ratings, stats)
        .where(F.col("rating") >= F.col("threshold"))
        .select("user_id", "product_id", "rating")
    )


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Drop repeated identical ``(user_id, product_id, rating)`` rows."""
    return ratings.select("user_id", "product_id", "rating").distinct()


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Bag union of two rating tables; every row of both is kept."""
    cols = ["user_id", "product_id", "rating"]
    return ratings.select(*cols).unionByName(new_ratings.select(*cols))


def pair_fraction(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from the seed and the given columns only.

    The first 32 bits of ``md5("seed:c1:c2...")``: independent of partitioning
    and row order, and reproducible in any engine that has md5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_test_split(normalized: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Tag each row ``train`` or ``test`` by its ``(user_id, product_id)`` pair.

    All rows of a pair land on the same side, so a repeated rating never sits
    on both sides.  Rows whose normalized value is null are dropped first.
    """
    side = F.when(pair_fraction(seed, "user_id", "product_id") < train_fraction, "train").otherwise("test")
    return normalized.where(F.col("normalized").isNotNull()).withColumn("side", side)
