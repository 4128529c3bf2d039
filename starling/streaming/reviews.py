"""The review feed as a stream of arriving files.

Three streaming jobs read parquet files of review rows as they land in a
folder: one appends ratings and quarantined rows, two keep per-product
rating counts and per-user means current by adding each micro-batch's
partial sums to a stored, bucketed table.  All of them checkpoint their
progress, resume after a stop, and write through the exactly-once sinks of
``starling.streaming.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators import ingest
from starling.sources.reviews import REVIEW_SCHEMA, conform_reviews
from starling.streaming import tables as sinks


def review_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Review rows from the parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform_reviews(reader.parquet(source_dir))


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_review_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's ratings to ``out_dir/ratings`` and its rejected
    rows, with reasons, to ``out_dir/quarantine``, exactly once per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_reviews(batch).persist()
        good = parsed.where(F.col("reason").isNull()).select("user_id", "product_id", "rating")
        bad = parsed.where(F.col("reason").isNotNull()).select(*batch.columns, "reason")
        sinks.append_batch(good, f"{out_dir}/ratings", batch_id)
        sinks.append_batch(bad, f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    stream = review_stream(spark, source_dir, max_files)
    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _rating_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return ingest.load_ratings(review_stream(spark, source_dir, max_files))


def _add_counts(keys: list[str], sums: list[str]):
    """Combine function for ``merge_batch``: add the batch's partial sums to the stored ones."""

    def combine(current, new):
        rows = new if current is None else current.unionByName(new)
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    return combine


def start_product_rating_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``out_dir/product_counts`` (product_id, n_ratings) current.

    Each micro-batch counts its own rows per product (a partial aggregate)
    and adds them to the stored counts of the touched buckets.  The stored
    table is the only state, so there is no streaming state store to size,
    and a replayed batch skips the buckets it already committed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = ingest.load_ratings(batch).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_ratings"))
        sinks.merge_batch(counts, f"{out_dir}/product_counts", ["product_id"], batch_id,
                          _add_counts(["product_id"], ["n_ratings"]))

    stream = review_stream(spark, source_dir, max_files)
    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_user_means(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep ``out_dir/user_means`` (user_id, n_ratings, total) current; read it
    with ``read_user_means``, which divides the total by the count."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stats = ingest.load_ratings(batch).groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")
        )
        sinks.merge_batch(stats, f"{out_dir}/user_means", ["user_id"], batch_id,
                          _add_counts(["user_id"], ["n_ratings", "total"]))

    stream = review_stream(spark, source_dir, max_files)
    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_product_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_upserted(spark, f"{out_dir}/product_counts", "product_id int, n_ratings bigint")


def read_user_means(spark: SparkSession, out_dir: str) -> DataFrame:
    stats = sinks.read_upserted(spark, f"{out_dir}/user_means", "user_id int, n_ratings bigint, total double")
    return stats.select("user_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"))
