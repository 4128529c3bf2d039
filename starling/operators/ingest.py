"""From the raw review feed to ratings, keys and the product catalog.

Every review row either becomes one ``(user_id, product_id, rating)`` row or
is quarantined with the first reason it fails.  The catalog keeps exactly one
``(name, categories)`` per product: the smallest variant in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import java_string_hash, rating_check, split_categories
from starling.sources.reviews import REVIEW_COLUMNS


def parse_reviews(
    reviews: DataFrame,
    user_col: str = "id",
    product_col: str = "asins",
    rating_col: str = "review_rating",
) -> DataFrame:
    """Attach ``user_id``, ``product_id``, ``rating`` and ``reason`` to each review.

    ``reason`` is null for a usable row, else the first failing check:
    ``missing <user_col>``, ``missing <product_col>``, ``missing rating``,
    ``not a number`` or ``not finite``.
    """
    chk = rating_check(F.col(rating_col))
    user, product = F.col(f"`{user_col}`"), F.col(f"`{product_col}`")
    reason = (
        F.when(user.isNull(), F.lit(f"missing {user_col}"))
        .when(product.isNull(), F.lit(f"missing {product_col}"))
        .when(F.col(rating_col).isNull(), F.lit("missing rating"))
        .otherwise(chk["reason"])
    )
    return reviews.select(
        "*",
        java_string_hash(user).alias("user_id"),
        java_string_hash(product).alias("product_id"),
        chk["rating"].alias("rating"),
        reason.alias("reason"),
    )


def load_ratings(reviews: DataFrame, user_col: str = "id", strict: bool = False) -> DataFrame:
    """One ``(user_id, product_id, rating)`` per usable review; duplicates kept.

    ``user_col`` names the user key column (``id`` by default; the reviewer's
    display name ``review_username`` is the alternative).  With ``strict``,
    any unusable row raises instead of being left out (this runs one count).
    ``all_or_no_ratings`` does the same while the ratings are read.
    """
    parsed = parse_reviews(reviews.select(user_col, "asins", "review_rating"), user_col=user_col)
    if strict:
        bad = parsed.where(F.col("reason").isNotNull()).groupBy("reason").count().collect()
        if bad:
            raise ValueError(f"unusable review rows: {sorted((r['reason'], r['count']) for r in bad)}")
    return parsed.where(F.col("reason").isNull()).select("user_id", "product_id", "rating")


#: How the error begins that an unusable row raises; the reason follows.
UNUSABLE_ROW = "unusable review row: "


def all_or_no_ratings(reviews: DataFrame) -> DataFrame:
    """As ``load_ratings``, but the first unusable row ends whatever job reads the result with an error.

    Rows are checked while they are read, so the feed is scanned once.
    """
    parsed = parse_reviews(reviews.select("id", "asins", "review_rating"))
    # A filter is evaluated even by a job that needs none of the columns.
    usable = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(UNUSABLE_ROW), "reason")).cast("boolean"))
    return parsed.where(usable).select("user_id", "product_id", "rating")


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Every review row that cannot become a rating, unchanged, with its reason."""
    parsed = parse_reviews(reviews)
    return parsed.where(F.col("reason").isNotNull()).select(*REVIEW_COLUMNS, "reason")


def rating_texts(reviews: DataFrame) -> DataFrame:
    """Each distinct rating text (null included) with its parse result."""
    texts = reviews.select(F.col("review_rating").alias("text")).distinct()
    chk = rating_check("text")
    return texts.select("text", chk["rating"].alias("rating"), chk["reason"].alias("reason"))


def category_texts(reviews: DataFrame) -> DataFrame:
    """Each distinct non-null primary-category text with its category array."""
    texts = (
        reviews.select(F.col("primary_categories").alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", split_categories("text").alias("categories"))


def surrogate_keys(reviews: DataFrame) -> DataFrame:
    """One row per distinct user key text (role ``user``) and product key text
    (role ``product``) with its integer key.  Texts are deduplicated before
    hashing, so the hash runs once per distinct text."""
    pairs = reviews.select(
        F.inline(
            F.array(
                F.struct(F.lit("user").alias("role"), F.col("id").alias("text")),
                F.struct(F.lit("product").alias("role"), F.col("asins").alias("text")),
            )
        )
    )
    return (
        pairs.where(F.col("text").isNotNull())
        .distinct()
        .select("role", "text", java_string_hash("text").alias("key"))
    )


def key_collisions(keys: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct texts of the same role."""
    return (
        keys.groupBy("role", "key")
        .agg(F.count(F.lit(1)).alias("n_texts"), F.sort_array(F.collect_list("text")).alias("texts"))
        .where(F.col("n_texts") >= 2)
        .select("role", "key", "n_texts", "texts")
    )


def distinct_products(reviews: DataFrame) -> DataFrame:
    """Distinct ``(product_id, name, categories)`` descriptions in the feed.

    Raw texts are deduplicated first (a map-side partial aggregate, so a hot
    product costs one row per task), then keyed and split, then deduplicated
    again because different texts can give equal keys or arrays.
    """
    raw = (
        reviews.select("asins", "name", "primary_categories")
        .where(
            F.col("asins").isNotNull()
            & F.col("name").isNotNull()
            & F.col("primary_categories").isNotNull()
        )
        .distinct()
    )
    return raw.select(
        java_string_hash("asins").alias("product_id"),
        "name",
        split_categories("primary_categories").alias("categories"),
    ).distinct()


def smallest_variant(products: DataFrame) -> DataFrame:
    """One row per product_id: the smallest ``(name, categories)`` in binary
    order (names first, then arrays element by element, shorter prefix first)."""
    best = F.min(F.struct("name", "categories")).alias("best")
    return products.groupBy("product_id").agg(best).select(
        "product_id", F.col("best.name").alias("name"), F.col("best.categories").alias("categories")
    )


def load_products(reviews: DataFrame) -> DataFrame:
    """The product catalog: exactly one name and category array per product."""
    return smallest_variant(distinct_products(reviews))


def product_categories(catalog: DataFrame) -> DataFrame:
    """Each catalog product's category array, unchanged."""
    return catalog.select("product_id", "categories")


def product_conflicts(descriptions: DataFrame) -> DataFrame:
    """Products whose review rows disagree on name or categories."""
    return (
        descriptions.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sort_array(F.collect_set("name")).alias("names"),
            F.min(F.struct("name", "categories"))["name"].alias("chosen_name"),
        )
        .where(F.col("n_variants") >= 2)
    )


def preview_rows(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rating rows in a defined order, numbered from 1."""
    order = [F.col("user_id"), F.col("product_id"), F.col("rating")]
    head = ratings.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the global top-n.
    pos = F.row_number().over(Window.orderBy(*order)).alias("pos")
    return head.select(pos, "user_id", "product_id", "rating")


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the latest crawl of each review, as one of its rows.

    Rows are the same review if they share a ``review_id``, or, without one,
    if they are equal but for what a later crawl changes (helpful votes and
    crawl times).  The row with the latest crawl time stays, then the one with
    the most helpful votes, then the smallest by its columns in order.
    """
    changing = ("review_num_helpful", "review_date_seen")
    same = F.struct("review_id", F.when(F.col("review_id").isNull(), F.struct(*[c for c in reviews.columns if c not in changing])).alias("rest"))
    votes = F.when(F.col("review_num_helpful").rlike(r"\A[0-9]+\z"), F.expr("try_cast(review_num_helpful as decimal(38,0))"))
    crawl = F.struct(F.array_max(F.split("review_date_seen", ",")).alias("seen"), votes.alias("votes"))
    # Two partial aggregates: repeated crawls shrink before the shuffle.
    ties = reviews.select(same.alias("same"), crawl.alias("crawl"), F.struct(*reviews.columns).alias("row"))
    ties = ties.groupBy("same", "crawl").agg(F.min("row").alias("row"))
    return ties.groupBy("same").agg(F.max_by("row", "crawl").alias("row")).select("row.*")
