"""Helpers shared by the corpus operators: written intermediate tables and row numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.session import job_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then start from files: nothing is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    folder = job_folder(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A join key of id and text hash, so that rows which share an id but not a text stay apart.

    Null ids and texts match each other.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def number_rows(df: DataFrame, *order: str, to: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of the columns ``order``, without gaps.

    The rows are range-partitioned and counted partition by partition, so no
    task ever holds more than its own range, however large a group of rows is.
    ``order`` should tell rows apart; fully equal rows come in any order.
    """
    placed = saved(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")),
        "numbered",
    )
    first = placed.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the range shuffle: small enough to send to every task.
    first = F.broadcast(first.select("_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return placed.join(first, "_range").withColumn(to, F.col("_at") - F.col("_first") + F.col("_before")).drop("_range", "_at", "_first", "_before")
