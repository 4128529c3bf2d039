"""One summary of every data problem the ingest and onboarding jobs handle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def data_quality_report(
    quarantine: DataFrame, collisions: DataFrame, conflicts: DataFrame, answer_checks: DataFrame
) -> DataFrame:
    """``check, reason, n_rows`` for each kind of problem found; none gives no row.

    Inputs: quarantined reviews (``reason``), key collisions (``role``),
    product conflicts, and validated answers (``valid``, ``reason``).
    """
    parts = [
        quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("review_quarantine").alias("check"), "reason", "n_rows"),
        collisions.groupBy(F.col("role").alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("key_collisions").alias("check"), "reason", "n_rows"),
        conflicts.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("product_conflicts").alias("check"), F.lit("variants").alias("reason"), "n_rows"),
        answer_checks.where(~F.col("valid")).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("validate_ratings").alias("check"), "reason", "n_rows"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("n_rows") > 0)
