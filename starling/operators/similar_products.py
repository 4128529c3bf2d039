"""Products liked by the same users: an exact top-k set-similarity join.

A product is the set of users who like it, and two products are as similar as
the Jaccard similarity of these sets.  Most users like few products, so the
pairs of products that they like are counted directly.  A shared account can
like a large part of all products; its pairs are never written out.  Its
products are walked through from the least liked one on instead, and a product
stops walking as soon as no later one can enter its list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import checkpoint_root

_PAIR = ["product_id", "similar_id"]
_LIST = ["product_id", "rank", "similar_id", "similarity", "n_common"]


def _jaccard(common: Column, size: Column, other: Column) -> Column:
    return common / (size + other - common)


def _place(size: Column, product: Column) -> Column:
    """Orders products by the number of users who like them, then by id, as one number."""
    return size * F.lit(2**32) + product.cast("long") + F.lit(2**31)


def _best(scored: DataFrame, k: int) -> DataFrame:
    """Each product's ``k`` most similar ones, ranked; ties go to more common users, then to the smaller id."""
    order = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), F.col("n_common").desc(), "similar_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _both_ways(pairs: DataFrame, *cols: str) -> DataFrame:
    """Every pair in both directions."""
    ends = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("similar_id"), *cols) for a, b in (_PAIR, _PAIR[::-1])]
    return pairs.select(F.explode(F.array(*ends)).alias("pair")).select("pair.*")


def similar_products(liked: DataFrame, k: int = 10, few: int = 100) -> DataFrame:
    """For every product, the ``k`` others with the largest share of users in common.

    ``liked`` holds ``user_id`` and ``product_id``; repeated rows count once.
    Returns ``product_id``, ``rank``, ``similar_id``, ``similarity`` (users who
    like both by users who like at least one) and ``n_common``.  Products
    without a common user give no row.

    Users who like more than ``few`` products are walked through as described
    above.  That bounds the work at ``few`` pairs for each liked product and
    doesn't change the result.
    """
    checkpoint_root(liked.sparkSession)
    likes = liked.select("user_id", "product_id").distinct()
    likes = likes.join(likes.groupBy("user_id").agg(F.count("*").alias("products")), "user_id").checkpoint()
    light, heavy = (likes.where(F.col("products") <= few), likes.where(F.col("products") > few).select("user_id", "product_id"))
    products = likes.groupBy("product_id").agg(F.count("*").alias("size"), F.count_if(F.col("products") > few).alias("n_heavy")).checkpoint()

    other = light.select("user_id", F.col("product_id").alias("similar_id"))
    counted = light.join(other, "user_id").where("product_id < similar_id").groupBy(*_PAIR).agg(F.count("*").alias("n_light"))
    counted = _both_ways(counted, "n_light").checkpoint()
    sized = _with_sizes(counted, products)
    bounds = sized.withColumn("similarity", _jaccard(F.col("n_light"), F.col("size"), F.col("other_size"))).withColumn("n_common", F.col("n_light"))
    if heavy.isEmpty():
        return _best(bounds, k).select(*_LIST)

    # The heavy users whom two products have in common are only looked up where they can matter.
    most = F.col("n_light") + F.least("n_heavy", "other_heavy")
    kth = _best(bounds, k).where(F.col("rank") == k).select("product_id", F.col("similarity").alias("least"))
    close = bounds.join(kth, "product_id", "left").where(F.coalesce("least", F.lit(0.0)) <= _jaccard(most, F.col("size"), F.col("other_size")))
    fans = heavy.groupBy("product_id").agg(F.collect_set("user_id").alias("fans")).checkpoint()
    best = _best(_scored(close.select(*_PAIR, "n_light", "size", "other_size"), fans), k).select(*_PAIR, "similarity", "n_common", "rank").checkpoint()
    return _walk(heavy.join(products, "product_id"), counted, fans, best, k).select(*_LIST)


def _with_sizes(pairs: DataFrame, products: DataFrame) -> DataFrame:
    others = products.select(F.col("product_id").alias("similar_id"), F.col("size").alias("other_size"), F.col("n_heavy").alias("other_heavy"))
    return pairs.join(products, "product_id").join(others, "similar_id")


def _scored(pairs: DataFrame, fans: DataFrame) -> DataFrame:
    """Exact similarities of pairs with ``n_light``, ``size`` and ``other_size``; ``fans`` lists each product's heavy users."""
    pairs = pairs.join(fans, "product_id", "left").join(fans.select(F.col("product_id").alias("similar_id"), F.col("fans").alias("others")), "similar_id", "left")
    common = F.col("n_light") + F.coalesce(F.size(F.array_intersect("fans", "others")), F.lit(0))
    return pairs.select(*_PAIR, common.alias("n_common"), "size", "other_size").select(*_PAIR, _jaccard(F.col("n_common"), F.col("size"), F.col("other_size")).alias("similarity"), "n_common")


def _walk(heavy: DataFrame, counted: DataFrame, fans: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Add to ``best`` the pairs that only heavy users have in common.

    Each heavy user's products are ordered by size and id and cut into blocks
    of about 16, 48, 192 and so on (fewer where the user has fewer products than
    others).  In every round, a product meets the next
    block of each of its heavy users, unless the ``k``-th in its list beats
    whatever is left there: a product that shares nothing but heavy users with
    this one is less similar the larger it is.
    """
    heavy = heavy.withColumn("place", _place(F.col("size"), F.col("product_id")))
    longest = heavy.groupBy("user_id").count().agg(F.max("count")).first()[0]
    shares = [16 * 4**i / longest for i in range(20) if 16 * 4**i < longest] + [1.0]
    ends = heavy.groupBy("user_id").agg(F.percentile_approx("place", shares).alias("ends"))
    block = F.least(F.size(F.filter("ends", lambda end: F.col("place") > end)), F.lit(len(shares) - 1))
    listed = heavy.join(ends, "user_id").withColumn("block", block).checkpoint()
    members = listed.select("user_id", "block", F.col("product_id").alias("similar_id"), F.col("size").alias("other_size"))
    walking = listed.select("user_id", "product_id", "size", "n_heavy", "ends")
    for block in range(len(shares)):
        met = walking.join(members.where(F.col("block") == block), "user_id").where("product_id <> similar_id")
        met = met.select(*_PAIR, "size", "other_size").distinct().join(counted, _PAIR, "left_anti").join(best, _PAIR, "left_anti")
        found = _scored(met.withColumn("n_light", F.lit(0)), fans)
        best = _best(best.drop("rank").unionByName(found), k).checkpoint()
        if block == len(shares) - 1:
            break
        last = best.where(F.col("rank") == k).select("product_id", F.col("similarity").alias("least"), F.col("n_common").alias("least_common"), F.col("similar_id").alias("last_id"))
        end_size, end_id = F.shiftright(F.col("ends")[block], 32), F.col("ends")[block].bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)
        reach = _jaccard(F.col("n_heavy"), F.col("size"), F.greatest(end_size, "n_heavy"))
        # At equal similarity, more common users or a smaller id can still win.
        tie = (reach == F.col("least")) & ((F.col("n_heavy") > F.least("least_common", end_size)) | (F.col("last_id") > end_id))
        walking = walking.join(last, "product_id", "left").where(F.col("least").isNull() | (reach > F.col("least")) | tie)
        walking = walking.select("user_id", "product_id", "size", "n_heavy", "ends").checkpoint()
        if walking.isEmpty():
            break
    return best
