"""Choose the factor model's rank and regularization by its error on ratings that it wasn't fitted to."""

from __future__ import annotations

import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators import als
from starling.operators.ratings import pair_fraction

RESULT_SCHEMA = "rank int, regularization double, n_valid long, rmse double, baseline_rmse double, chosen boolean, test_rmse double"


class Error(NamedTuple):
    """How far predictions are from the ratings: the rows measured, their error, and that of always predicting 1.0."""

    rows: int
    rmse: float | None
    baseline_rmse: float | None


def prediction_error(ratings: DataFrame, factors: DataFrame) -> Error:
    """The root mean squared error over the rows of ``ratings`` (``normalized``) whose user and product both have factors."""
    predicted = als.predict_pairs(ratings.select("user_id", "product_id").distinct(), factors)
    held = ratings.select("user_id", "product_id", F.col("normalized").alias("actual")).join(predicted, ["user_id", "product_id"])
    return Error(*als.holdout_rmse(held).first())


def tune_factor_model(
    split: DataFrame,
    ranks: Iterable[int] = (2, 4, 8),
    regularizations: Iterable[float] = (0.01, 0.1, 0.2),
    seed: int = 42,
    train_fraction: float = 0.8,
    at_once: int = 3,
    num_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit every combination of rank and regularization and choose the one with the smallest validation error.

    ``split`` is the result of ``ratings.train_test_split``.  Its training side
    is divided again, by (user, product) pair: candidates are fitted to the
    larger part and measured on the smaller one.  Ties go to the smaller rank,
    then to the larger regularization.  The chosen one is fitted again to the
    whole training side; only then is the test side looked at.

    ``at_once`` fits run side by side, as each one alone leaves much of a
    cluster idle.  Returns one row for each candidate (``RESULT_SCHEMA``) and
    the factor table of the chosen model.
    """
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    # Another seed than the first split's, or all pairs would fall into the larger part.
    larger = pair_fraction(seed + 1, "user_id", "product_id") < train_fraction
    fitted, valid = train.where(larger), train.where(~larger)
    candidates = sorted(product(ranks, regularizations), key=lambda c: (c[0], -c[1]))

    def factors(rows: DataFrame, candidate: tuple[int, float]) -> DataFrame:
        return als.factor_table(als.fit_als(rows, rank=candidate[0], reg=candidate[1], seed=seed, num_blocks=num_blocks))

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        errors = list(pool.map(lambda c: prediction_error(valid, factors(fitted, c)), candidates))
    best = min(range(len(candidates)), key=lambda i: math.inf if errors[i].rmse is None else errors[i].rmse)
    chosen = factors(train, candidates[best])
    test_rmse = prediction_error(test, chosen).rmse
    # All candidates know the same users and products, so they share one baseline, down to the last bit.
    errors = [e._replace(baseline_rmse=errors[0].baseline_rmse) for e in errors]
    rows = [(*c, *e, i == best, test_rmse if i == best else None) for i, (c, e) in enumerate(zip(candidates, errors))]
    return split.sparkSession.createDataFrame(rows, RESULT_SCHEMA), chosen
