"""A stored dictionary that gives every key text its own small whole number for good.

Hashed keys need no dictionary, but two texts can share one, and the more
texts there are the more do.  Here each run only adds the texts that are new,
numbered on from those stored, so a number never changes or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ingest import parse_reviews
from starling.session import checkpoint_root

DICTIONARY_SCHEMA = "role string, text string, key int"


def key_texts(*tables: DataFrame) -> DataFrame:
    """The distinct user (``id``) and product (``asins``) texts of some tables: ``role``, ``text``."""
    found = None
    for table in tables:
        texts = table.select(F.explode(F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).alias("text")) for role, c in (("user", "id"), ("product", "asins"))))).alias("t")).select("t.*")
        found = texts if found is None else found.union(texts)
    return found.where(F.col("text").isNotNull()).distinct()


def new_keys(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Numbers for those of ``texts`` (distinct ``role``, ``text``) that ``dictionary`` lacks.

    Within each role they continue without gaps from the largest stored
    ``key``, or from 0.  Rows are counted partition by partition, so no task
    has to see all of them.
    """
    checkpoint_root(texts.sparkSession)
    fresh = texts.join(dictionary.select("role", "text"), ["role", "text"], "left_anti").repartition("role", "text").sortWithinPartitions("role")
    # Stored once, so that a task that is run again can't number its rows differently.
    placed = fresh.select("role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    parts = placed.groupBy("role", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("role").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    stored = dictionary.groupBy("role").agg((F.max("key") + 1).alias("stored"))
    # One row for each role and partition: few enough for every task.
    starts = parts.select("role", "part", "first", F.coalesce(before, F.lit(0)).alias("before")).join(stored, "role", "left")
    key = F.col("at") - F.col("first") + F.col("before") + F.coalesce("stored", F.lit(0))
    return placed.join(F.broadcast(starts), ["role", "part"]).select("role", "text", key.cast("int").alias("key"))


def load_ratings_by_dictionary(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """As ``ingest.load_ratings``, with the dictionary's numbers as ``user_id`` and ``product_id``."""
    usable = parse_reviews(reviews.select("id", "asins", "review_rating")).where(F.col("reason").isNull()).select("id", "asins", "rating")
    users, products = (dictionary.where(F.col("role") == role).select(F.col("text").alias(c), F.col("key").alias(key)) for role, c, key in (("user", "id", "user_id"), ("product", "asins", "product_id")))
    return usable.join(users, "id").join(products, "asins").select("user_id", "product_id", "rating")
