"""The project's batch jobs: each reads its inputs, writes its tables, and resumes.

Every job writes its outputs as one version (``run_id``) of versioned tables
under ``out_dir`` (see ``starling.plans.tables``).  A job re-run with the same
``run_id`` skips every table already committed and finishes the rest, so a
stopped run resumes without redoing finished steps; a new ``run_id`` replaces
the outputs for readers without deleting the old ones.  Jobs hand tables to
each other through these written tables, which also cuts long lineages.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import als, dense_keys, ingest, neighbors, onboarding, ratings
from starling.operators.hit_rate import recommendation_hit_rate
from starling.operators.model_selection import tune_factor_model
from starling.operators.similar_products import similar_products
from starling.plans import tables

RATING_SCHEMA = "user_id int, product_id int, rating double"


def together(*steps):
    """Run independent steps (functions of no arguments) in threads; return their results."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


@dataclass(frozen=True)
class Run:
    """Where one run's tables live: ``out_dir/<table>/<run_id>-<attempt>``."""

    spark: SparkSession
    out_dir: str
    run_id: str

    @classmethod
    def new(cls, spark: SparkSession, out_dir: str) -> "Run":
        """A run with a fresh id: its tables replace earlier runs' for readers."""
        return cls(spark, out_dir, tables.new_run_id())

    def table(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        tables.write_version(df, self.table(name), self.run_id)
        return self.read(name)

    def write_all(self, named: dict[str, DataFrame]) -> None:
        """Write independent tables as concurrent Spark jobs.

        Each write is its own job; submitting them together lets small jobs
        share the executors instead of running one after another.
        """
        together(*[(lambda df=df, n=n: self.write(df, n)) for n, df in named.items()])

    def read(self, name: str) -> DataFrame:
        return tables.read_latest(self.spark, self.table(name), self.run_id)

    def done(self, *names: str) -> bool:
        return all(tables.is_committed(self.spark, self.table(n), self.run_id) for n in names)


# ------------------------------------------------------------------ ingest


#: The tables that come from the review feed alone, and how.
FEED_TABLES = {
    "ratings": ingest.load_ratings,
    "quarantine": ingest.review_quarantine,
    "catalog": ingest.load_products,
    "key_collisions": lambda reviews: ingest.key_collisions(ingest.surrogate_keys(reviews)),
    "product_conflicts": lambda reviews: ingest.product_conflicts(ingest.distinct_products(reviews)),
}


def write_feed_tables(run: Run, reviews: DataFrame, *names: str) -> None:
    """Write those of the named ``FEED_TABLES`` (all by default) that this run lacks."""
    run.write_all({name: FEED_TABLES[name](reviews) for name in names or FEED_TABLES if not run.done(name)})


def ingest_reviews(run: Run, reviews: DataFrame) -> DataFrame:
    """Validate the feed; write ratings, quarantine, catalog and key collisions.

    Every input row lands in exactly one of ``ratings`` and ``quarantine``.
    Returns the rating table.
    """
    write_feed_tables(run, reviews)
    return run.read("ratings")


class UnusableReview(ValueError):
    """A review row that can't become a rating ended a strict load; ``reason`` says what is wrong with it."""

    def __init__(self, reason: str):
        super().__init__(ingest.UNUSABLE_ROW + reason)
        self.reason = reason


def load_ratings_strict(run: Run, reviews: DataFrame) -> DataFrame:
    """Write the ratings of a feed whole, or raise ``UnusableReview`` and publish nothing.

    The write itself fails at the first unusable row that a task meets, and a
    failed write never becomes a version of the table.
    """
    try:
        return run.write(ingest.all_or_no_ratings(reviews), "strict_ratings")
    except Exception as error:
        found = re.search(f"{ingest.UNUSABLE_ROW}([a-z_ ]+)", str(error))
        if found is None:
            raise
        raise UnusableReview(found[1].strip()) from error


def assign_dense_keys(run: Run, reviews: DataFrame, *others: DataFrame) -> DataFrame:
    """Add the keys that are new in ``reviews`` and other tables to the stored dictionary; write the ratings with its numbers.

    Returns the whole dictionary (``role``, ``text``, ``key``).  All runs under
    one folder share it; each adds a version that holds its new keys alone, and
    only one may run at a time.
    """
    table = run.table("dense_keys")
    if not run.done("dense_keys"):
        known = tables.read_all(run.spark, table, dense_keys.DICTIONARY_SCHEMA)
        tables.write_version(dense_keys.new_keys(dense_keys.key_texts(reviews, *others), known), table, run.run_id)
    dictionary = tables.read_all(run.spark, table, dense_keys.DICTIONARY_SCHEMA)
    run.write(dense_keys.load_ratings_by_dictionary(reviews, dictionary), "dense_ratings")
    return dictionary


# --------------------------------------------------------------- onboarding


def stored_new_ratings(run: Run) -> DataFrame:
    """All new-user ratings stored so far (one append batch per run)."""
    return tables.read_all(run.spark, run.table("new_ratings"), RATING_SCHEMA)


def onboard_new_users(run: Run, prompts: DataFrame, answers: DataFrame) -> DataFrame:
    """Turn answers into ratings, append the new pairs once, write normalized ratings.

    Needs ``ingest_reviews`` for the same run.  Rejected answers are written
    with their reasons.  The stored new-rating table only gains pairs it does
    not hold yet, so re-running with the same answers adds nothing.
    """
    run.write(onboarding.rejected_answers(answers), "rejected_answers")
    table = run.table("new_ratings")
    if not tables.is_committed(run.spark, table, run.run_id):
        fresh = onboarding.ingest_new_ratings(prompts, answers)
        known = stored_new_ratings(run).select("user_id", "product_id")
        additions = fresh.join(known, ["user_id", "product_id"], "left_anti")
        tables.write_version(additions, table, run.run_id)
    all_ratings = ratings.append_ratings(run.read("ratings"), stored_new_ratings(run))
    return run.write(ratings.normalize_ratings(all_ratings), "normalized")


def new_users(run: Run) -> DataFrame:
    return stored_new_ratings(run).select("user_id").distinct()


# ---------------------------------------------------------------------- ALS


def _model(run: Run, seed: int, num_blocks: int | None) -> ALSModel:
    """Fit ALS on the training side, or load this run's saved model."""
    table = run.table("als_model")
    marker = "itemFactors/_SUCCESS"
    done = tables.committed_folder(run.spark, table, run.run_id, marker=marker)
    if done is not None:
        return ALSModel.load(done)
    split = run.read("split")
    model = als.fit_als(split.where(F.col("side") == "train"), seed=seed, num_blocks=num_blocks)
    folder = tables.new_attempt_folder(table, run.run_id)
    # Spark writes the item factors last, so their commit marker only
    # exists once the whole model is saved.
    model.save(folder)
    # If another writer saved this run's model too, everyone uses the same
    # (first committed) one, so factors and recommendations always agree.
    return ALSModel.load(tables.committed_folder(run.spark, table, run.run_id, marker=marker))


def train_als(
    run: Run, seed: int = 42, dedupe_splits: bool = False, num_blocks: int | None = None
) -> tuple[ALSModel, DataFrame]:
    """Split the normalized ratings, fit ALS and write the model and factor tables.

    With ``dedupe_splits``, repeated identical ratings are removed within each
    side of the split before training and evaluation (off by default: the
    fit sees every rating row).
    """
    split = ratings.train_test_split(run.read("normalized"), seed=seed)
    if dedupe_splits:
        split = split.dropDuplicates(["user_id", "product_id", "rating", "side"])
    run.write(split, "split")
    model = _model(run, seed, num_blocks)
    factors = run.write(als.factor_table(model), "factors")
    return model, factors


def evaluate_als(run: Run, seed: int = 42) -> DataFrame:
    """Predict held-out pairs, write the comparison table, return the RMSE row."""
    _, factors = train_als(run, seed)
    split = run.read("split")
    predictions = run.write(als.predict_pairs(als.scoring_pairs(split), factors), "predictions")
    comparison = run.write(als.actual_vs_predicted(split, predictions), "comparison")
    return als.holdout_rmse(comparison)


def recommend_als(run: Run, seed: int = 42, k: int = 10, num_blocks: int | None = None) -> DataFrame:
    """The ALS job: train, write the held-out comparison, write each new user's
    ``k`` named recommendations, and return them."""
    _, factors = train_als(run, seed, num_blocks=num_blocks)
    evaluate_als(run, seed)
    recs = als.recommend_for_users(factors, new_users(run), k=k)
    run.write(recs, "als_recommendations")
    named = als.enrich_recommendations(run.read("als_recommendations"), run.read("catalog"))
    return run.write(named, "als_named_recommendations")


def choose_factor_model(run: Run, seed: int = 42, num_blocks: int | None = None) -> DataFrame:
    """Write the validation errors of nine factor models and the factors of the best one.

    Needs the run's normalized ratings."""
    split = run.write(ratings.train_test_split(run.read("normalized"), seed=seed), "split")
    errors, factors = tune_factor_model(split, seed=seed, num_blocks=num_blocks)
    run.write(factors, "tuned_factors")
    return run.write(errors, "tuning")


# --------------------------------------------------------------- neighbours


def recommend_neighbors(run: Run, k_neighbors: int = 10, k: int = 10) -> DataFrame:
    """The neighbourhood job over raw ratings (reviews plus new users):
    write interest vectors, neighbour lists and recommendations."""
    all_ratings = ratings.append_ratings(run.read("ratings"), stored_new_ratings(run))
    catalog = run.read("catalog")
    vectors = run.write(neighbors.user_interest_vectors(all_ratings, catalog), "interest_vectors")
    targets = neighbors.target_user_vectors(vectors, new_users(run))
    nearest = run.write(neighbors.nearest_users(targets, vectors, k=k_neighbors), "neighbors")
    scores = neighbors.neighbor_scores(nearest, ratings.liked_ratings(all_ratings), catalog, k)
    return run.write(neighbors.neighbor_recommend(scores, catalog, k), "neighbor_recommendations")


def all_users_nearest(run: Run, k: int = 10) -> DataFrame:
    """The full neighbour graph: every user's ``k`` most similar users."""
    if not run.done("interest_vectors"):
        recommend_neighbors(run)
    vectors = run.read("interest_vectors")
    top = neighbors.nearest_users(vectors, vectors, k=k)
    return run.write(top, "neighbor_graph")


def list_similar_products(run: Run, k: int = 10) -> DataFrame:
    """Write the ``k`` products most liked by the same reviewers as each product, for its page.

    Needs the run's ratings and catalog."""
    similar = similar_products(ratings.liked_ratings(run.read("ratings")), k)
    names = run.read("catalog").select(F.col("product_id").alias("similar_id"), "name")
    listed = similar.join(names, "similar_id", "left")
    return run.write(listed.select("product_id", "rank", "similar_id", "name", "similarity", "n_common"), "similar_products")


def measure_hit_rates(run: Run, onboarded: DataFrame, seed: int = 42, num_blocks: int | None = None) -> DataFrame:
    """Write how often each recommender brings back a favourite that was hidden from it.

    ``onboarded`` holds the ratings that new users gave when they joined; needs the run's ratings and catalog."""
    all_ratings = ratings.append_ratings(run.read("ratings"), onboarded)
    return run.write(recommendation_hit_rate(all_ratings, onboarded, run.read("catalog"), seed=seed, num_blocks=num_blocks), "hit_rates")


# -------------------------------------------------------------- end to end


def recommend_new_users(
    run: Run, reviews: DataFrame, prompts: DataFrame, answers: DataFrame, seed: int = 42, num_blocks: int | None = None
) -> DataFrame:
    """Ingest, onboard, and run both recommenders; return both lists stacked.

    Each step's tables are committed before the next starts; re-running with
    the same ``run_id`` after a stop skips the finished steps.  ``num_blocks``
    is how many blocks ALS trains in (by default one per core, 10 at least).
    """
    ingest_reviews(run, reviews)
    if not run.done("normalized"):
        onboard_new_users(run, prompts, answers)
    # The two recommenders only share their inputs, so they run side by side.
    steps = []
    if not run.done("als_named_recommendations"):
        steps.append(lambda: recommend_als(run, seed, num_blocks=num_blocks))
    if not run.done("neighbor_recommendations"):
        steps.append(lambda: recommend_neighbors(run))
    if steps:
        together(*steps)
    als_rows = run.read("als_named_recommendations").select(
        F.lit("als").alias("method"), "user_id", "rank", "product_id", "name", "score"
    )
    nb_rows = run.read("neighbor_recommendations").select(
        F.lit("neighbor").alias("method"), "user_id", "rank", "product_id", "name", "score"
    )
    return run.write(als_rows.unionByName(nb_rows), "recommendations")
