"""Onboarding: popular products to show new users, and their answers as ratings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import answer_check, java_string_hash
from starling.operators.ratings import pair_fraction


def validate_answers(answers: DataFrame) -> DataFrame:
    """One row per distinct ``answer_id``: whether the answer is a whole number 1 to 5."""
    chk = answer_check("answer")
    return (
        answers.select("answer_id", "answer")
        .dropDuplicates(["answer_id"])
        .select(
            "answer_id",
            chk["reason"].isNull().alias("valid"),
            chk["rating"].alias("rating"),
            chk["reason"].alias("reason"),
        )
    )


def rejected_answers(answers: DataFrame) -> DataFrame:
    """The invalid answers, one row per ``answer_id``, with their reason."""
    return validate_answers(answers).where(~F.col("valid")).select("answer_id", "reason")


def first_valid_answers(prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """Per shown ``(id, asins)``: the earliest valid answer (then smallest id).

    Only answers about a product actually shown to that user count.  The pick
    is a ``min`` over ``(answered_at, answer_id)``, a partial aggregate, so late
    or repeated deliveries change nothing.
    """
    chk = answer_check("answer")
    valid = answers.select(
        "id", "asins", "answered_at", "answer_id", chk["rating"].alias("value"), chk["reason"].alias("reason")
    ).where(F.col("reason").isNull())
    shown = prompts.select("id", "asins")
    first = (
        valid.join(shown, ["id", "asins"], "left_semi")
        .groupBy("id", "asins")
        .agg(F.min(F.struct("answered_at", "answer_id", "value")).alias("first"))
    )
    return first.select("id", "asins", F.col("first.value").alias("value"))


def ingest_new_ratings(prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """New users' ratings: one per shown ``(user, product)`` with a valid answer."""
    first = first_valid_answers(prompts, answers)
    return first.select(
        java_string_hash("id").alias("user_id"),
        java_string_hash("asins").alias("product_id"),
        F.col("value").cast("double").alias("rating"),
    )


def product_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per product (not distinct users); the popularity measure."""
    return ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def most_rated_products(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with most ratings, ties by smaller id, ranked from 1."""
    order = [F.col("n_ratings").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n)
    # The window runs over the n rows left after the global top-n.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id", "n_ratings"
    )


def attach_product_names(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each ranked popular product its catalog name; unknown products drop out.

    ``top`` is a top-n table (at most a few hundred rows), so it is the
    broadcast side and the catalog is streamed without a shuffle.
    """
    return F.broadcast(top).join(catalog.select("product_id", "name"), "product_id").select(
        "rank", "product_id", "n_ratings", "name"
    )


def sample_popular_products(pool: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` pool rows without replacement.

    Rows are ordered by a hash of the seed and the product id alone, so the
    sample does not depend on partitioning, and other seeds give other samples.
    """
    return (
        pool.orderBy(pair_fraction(seed, "product_id"), F.col("product_id"))
        .limit(n)
        .select("product_id", "name", "n_ratings")
    )


def approx_most_rated_products(ratings: DataFrame, n: int = 100, counters: int = 4000) -> DataFrame:
    """Most-rated products from bounded-memory frequency summaries.

    Each task keeps a Misra-Gries summary of at most ``counters`` product
    counters (it undercounts a product by at most rows_in_task / (counters+1)).
    Summaries are summed per product, so every estimate is within
    N / (counters + 1) below the exact count, whatever the partitioning; the
    top ``n`` estimates are returned.  Only ``tasks * counters`` rows shuffle.
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["product_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"product_id": summary.index.astype("int32"), "est": summary.values})

    partial = ratings.select("product_id").mapInPandas(summarize, "product_id int, est bigint")
    totals = partial.groupBy("product_id").agg(F.sum("est").alias("est"))
    return totals.orderBy(F.col("est").desc(), F.col("product_id")).limit(n)
