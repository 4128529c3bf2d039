"""Folding new users into a fitted factor model without retraining it.

A new user's factor is the ALS user step with the product factors held
fixed: ``x = (Y'Y + reg * n * I)^-1 Y'r`` over the products they rated (the
same count-scaled regularization as training).  The normal equations are
summed with a grouped aggregate, so a user with many ratings is reduced on
the map side; only one small row per user reaches Python, where the
``rank x rank`` systems are solved in a batch.

Scoring a set of users against every product uses blocked top-k: each block of
users meets each block of products (a million at most) in a cogroup task that
keeps the best ``k`` per user, and a final per-user top-k merges the blocks.
No score exceeds the product of the lengths of both factors, so a task scores
the products of longest factors first and soon needs no others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks
from starling.operators.best_matches import best_matches
from starling.session import empty_frame


def fold_in_users(user_ratings: DataFrame, item_factors: DataFrame, rank: int = 4, reg: float = 0.01,
                  target: str = "normalized") -> DataFrame:
    """Factors for the users of ``user_ratings`` (``user_id, product_id, <target>``)
    given ``item_factors`` (``product_id, features``); ``user_id, features``."""
    rows = user_ratings.join(item_factors.select("product_id", F.col("features").alias("y")), "product_id")
    sums = [F.sum(F.col("y")[i].cast("double") * F.col("y")[j].cast("double")).alias(f"a{i}_{j}")
            for i in range(rank) for j in range(rank)]
    sums += [F.sum(F.col("y")[i].cast("double") * F.col(target)).alias(f"b{i}") for i in range(rank)]
    normal = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *sums)

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            a = pdf[[f"a{i}_{j}" for i in range(rank) for j in range(rank)]].to_numpy().reshape(-1, rank, rank)
            b = pdf[[f"b{i}" for i in range(rank)]].to_numpy()
            a = a + reg * pdf["n"].to_numpy()[:, None, None] * np.eye(rank)[None, :, :]
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": pdf["user_id"].astype("int32"),
                                "features": list(x.astype(np.float32))})

    return normal.mapInPandas(solve, "user_id int, features array<float>")


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _factors(table: pa.Table) -> np.ndarray:
    column = table["features"].combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _best_products(users: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """The ``k`` products of one block with the highest score for each user of another, without those the user has ``seen``."""
    user_ids, ids = (np.asarray(table.column(0), dtype=np.int64) for table in (users, products))
    if not len(user_ids) or not len(ids):
        return pa.table({"user_id": pa.array([], pa.int32()), "product_id": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
    x, y = _factors(users), _factors(products)
    seen = users["seen"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(seen), 0).to_numpy(zero_copy_only=False))])
    seen = np.asarray(seen.flatten(), dtype=np.int64)

    def score(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        # Summed factor by factor, so products with equal factors get equal scores and ties stay ties.
        scores = np.zeros((len(rows), len(cols)))
        for f in range(x.shape[1]):
            scores += x[rows, f : f + 1] * y[cols, f]
        known = np.concatenate([seen[first[r] : first[r + 1]] for r in rows])
        if len(known):
            order = np.argsort(ids[cols])
            at = order[np.minimum(np.searchsorted(ids[cols], known, sorter=order), len(cols) - 1)]
            here = ids[cols[at]] == known
            scores[np.repeat(np.arange(len(rows)), first[rows + 1] - first[rows])[here], at[here]] = -np.inf
        return scores

    rows, cols, scores = best_matches(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1), ids, k, score)
    return pa.table({"user_id": pa.array(user_ids[rows], pa.int32()), "product_id": pa.array(ids[cols], pa.int32()), "score": pa.array(scores)})


def top_products_by_dot(
    users: DataFrame, items: DataFrame, k: int = 10, block_rows: int = 65_536, seen: DataFrame | None = None,
    max_partitions: int = 20_000, product_rows: int = 1_000_000,
) -> DataFrame:
    """Each user's ``k`` best products by ``dot(user, product)`` (ties: smaller id).

    ``users``: ``user_id, features``; ``items``: ``product_id, features``.
    Products in ``seen`` (``user_id, product_id``) are left out of that user's
    list; a user row carries only the seen products of its product block.
    A task holds about ``block_rows`` users and ``product_rows`` products.
    Returns ``user_id, rank, product_id, score`` with the score in double.
    """
    n_u, n_i = users.count(), items.count()
    spark = users.sparkSession
    if n_u == 0 or n_i == 0:
        return empty_frame(spark, "user_id int, rank int, product_id int, score double")
    ub, ib = max(_blocks(n_u, block_rows), min(spark.sparkContext.defaultParallelism, _blocks(n_u, 64))), _blocks(n_i, product_rows)
    in_block = F.pmod(F.xxhash64("product_id"), F.lit(ib))
    u = users.select("user_id", "features", F.pmod(F.xxhash64("user_id"), F.lit(ub)).alias("ub"),
                     F.explode(F.sequence(F.lit(0), F.lit(ib - 1)).cast("array<bigint>")).alias("ib"))
    if seen is None:
        u = u.withColumn("seen", F.array().cast("array<int>"))
    else:
        known = seen.select("user_id", "product_id", in_block.alias("ib"))
        known = known.groupBy("user_id", "ib").agg(F.collect_set("product_id").alias("seen"))
        u = u.join(known, ["user_id", "ib"], "left")
    i = items.select("product_id", "features", in_block.alias("ib"),
                     F.explode(F.sequence(F.lit(0), F.lit(ub - 1)).cast("array<bigint>")).alias("ub"))
    u = u.select("user_id", "features", "seen", "ub", "ib")

    def kernel(block: pa.Table, products: pa.Table) -> pa.Table:
        return _best_products(block, products, k)

    # One task per block pair: an explicit count is not merged by adaptive execution.
    pairs = min(ub * ib, max_partitions)
    scored = (
        u.repartition(pairs, "ub", "ib").groupBy("ub", "ib")
        .cogroup(i.repartition(pairs, "ub", "ib").groupBy("ub", "ib"))
        .applyInArrow(kernel, "user_id int, product_id int, score double")
    )
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_id", "score")


ship_with_tasks(__name__)
