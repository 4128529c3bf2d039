"""Properties the tables promise: seeded sampling, split fractions, idempotent merges."""

from pyspark.sql import functions as F

from starling.operators import catalog, ingest, onboarding, ratings
from starling.plans import entrypoints as E
from starling.plans import feed
from tests.helpers import bag


def test_sample_depends_only_on_seed_and_pool(spark, data_root):
    pool = E.attach_product_names(spark, f"{data_root}/sf0.01").cache()
    a = {r.product_id for r in onboarding.sample_popular_products(pool, seed=42).collect()}
    b = {r.product_id for r in onboarding.sample_popular_products(pool.repartition(7), seed=42).collect()}
    others = [{r.product_id for r in onboarding.sample_popular_products(pool, seed=s).collect()} for s in (1, 2, 3)]
    assert a == b and len(a) == 5
    assert any(o != a for o in others)
    small = pool.limit(3)
    assert onboarding.sample_popular_products(small, n=5).count() == 3


def test_split_keeps_about_eighty_percent_of_pairs(spark, data_root):
    # Made-up pairs: 20,000 distinct (user, product) keys.
    pairs = spark.range(20000).select(
        (F.col("id") % 997).cast("int").alias("user_id"),
        (F.col("id") / 997).cast("int").alias("product_id"),
        F.lit(4.0).alias("rating"),
        F.lit(1.0).alias("normalized"),
    )
    split = ratings.train_test_split(pairs, seed=42)
    share = split.where(F.col("side") == "train").count() / 20000
    assert abs(share - 0.8) < 0.01
    other = ratings.train_test_split(pairs, seed=43)
    assert split.join(other, ["user_id", "product_id", "side"]).count() < 20000


def test_catalog_ignores_repeated_rows(spark, data_root):
    reviews = feed.reviews(spark, f"{data_root}/odd")
    once = bag(ingest.load_products(reviews).collect())
    twice = bag(ingest.load_products(reviews.unionByName(reviews)).collect())
    assert once == twice


def test_merge_is_idempotent_and_order_free(spark, data_root):
    reviews = feed.reviews(spark, f"{data_root}/sf0.01")
    part = F.pmod(F.xxhash64("asins", "name", "review_id"), F.lit(3))
    first, second, third = (reviews.where(part == i) for i in range(3))
    full = bag(ingest.load_products(reviews).collect())
    stored = ingest.load_products(first)
    forward = catalog.merge_catalog(catalog.merge_catalog(stored, second), third)
    backward = catalog.merge_catalog(catalog.merge_catalog(stored, third), second)
    again = catalog.merge_catalog(forward, third)
    assert bag(forward.collect()) == full
    assert bag(backward.collect()) == full
    assert bag(again.collect()) == full
