"""The review feed: one row per crawled review, 24 text columns.

The feed is read with a fixed schema, never inferred: every column is a
string, in the source's order, and columns are selected by name.  Product
attributes repeat on every review of the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The feed's 24 columns, in source order.
REVIEW_COLUMNS = (
    "id",
    "date_added",
    "date_updated",
    "name",
    "asins",
    "brand",
    "categories",
    "primary_categories",
    "image_urls",
    "url_keys",
    "manufacturer",
    "manufacturer_number",
    "review_date",
    "review_date_seen",
    "review_did_purchase",
    "review_do_recommend",
    "review_id",
    "review_num_helpful",
    "review_rating",
    "review_source_urls",
    "review_text",
    "review_title",
    "review_username",
    "source_urls",
)

# Header names of the crawled CSV, for the same columns in the same order.
CRAWLED_HEADER = (
    "id",
    "dateAdded",
    "dateUpdated",
    "name",
    "asins",
    "brand",
    "categories",
    "primaryCategories",
    "imageURLs",
    "keys",
    "manufacturer",
    "manufacturerNumber",
    "reviews.date",
    "reviews.dateSeen",
    "reviews.didPurchase",
    "reviews.doRecommend",
    "reviews.id",
    "reviews.numHelpful",
    "reviews.rating",
    "reviews.sourceURLs",
    "reviews.text",
    "reviews.title",
    "reviews.username",
    "sourceURLs",
)

REVIEW_SCHEMA = StructType([StructField(c, StringType(), True) for c in REVIEW_COLUMNS])


def conform_reviews(df: DataFrame) -> DataFrame:
    """Select the 24 feed columns by name, in order, as strings."""
    missing = [c for c in REVIEW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"review feed lacks columns: {missing}")
    return df.select(*[df[f"`{c}`"].cast("string").alias(c) for c in REVIEW_COLUMNS])


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the review feed at ``path`` with the fixed 24-column text schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``.  Values are not trimmed,
    cast or deduplicated; the row count equals the input's.
    """
    if fmt == "csv":
        return read_reviews_csv(spark, path)
    return conform_reviews(spark.read.schema(REVIEW_SCHEMA).parquet(path))


def read_reviews_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV copy of the feed.

    The header tells which column is which, in any order, by this library's
    names or by those of the crawled CSV; all files of a folder share one
    header.  A doubled quote inside a quoted field is one quote, and a quoted field may
    span lines.  Nothing is trimmed or inferred.  An unquoted empty field is
    null and a quoted empty field (``""``) is the empty string.
    """
    rows = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Only an unquoted empty field yields the parser's null token; Spark
        # would otherwise also turn a quoted empty string into null.
        .option("nullValue", "\u0000")
        .csv(path)
    )
    names = dict(zip(CRAWLED_HEADER, REVIEW_COLUMNS))
    return conform_reviews(rows.toDF(*[names.get(c, c) for c in rows.columns]))


def write_reviews_csv(df: DataFrame, path: str) -> None:
    """Write the feed as headered CSV that ``read_reviews_csv`` reads back exactly."""
    (
        conform_reviews(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
