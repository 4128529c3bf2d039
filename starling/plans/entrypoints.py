"""One function per published table, each taking ``(spark, data_dir)``.

These compose the operators over the tables of a data folder (see
``starling.plans.feed``) and return the resulting DataFrame; jobs that must
persist their outputs write them under the session's checkpoint folder first
and return what they wrote.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import als, ingest, neighbors, onboarding, quality, ratings
from starling.plans import feed, jobs
from starling.session import checkpoint_root, job_folder

# ---------------------------------------------------------------- ingest


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed as delivered: 24 text columns, every row."""
    return feed.reviews(spark, data_dir)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct user and product key text with its integer key."""
    return ingest.surrogate_keys(feed.reviews(spark, data_dir))


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct primary-category text with its category array."""
    return ingest.category_texts(feed.reviews(spark, data_dir))


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct star-rating text with its parsed value or rejection reason."""
    return ingest.rating_texts(feed.reviews(spark, data_dir))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per usable review, keyed by the hashed record id."""
    return ingest.load_ratings(feed.reviews(spark, data_dir))


def load_ratings_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings keyed by the reviewer's display name instead of the record id."""
    return ingest.load_ratings(feed.reviews(spark, data_dir), user_col="review_username")


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows that cannot become ratings, unchanged, with the reason."""
    return ingest.review_quarantine(feed.reviews(spark, data_dir))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (product, name, categories) description in the feed."""
    return ingest.distinct_products(feed.reviews(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog computed directly from the feed (not written)."""
    return ingest.load_products(feed.reviews(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog product's category array."""
    return ingest.product_categories(_catalog(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key texts that share an integer key and would merge silently."""
    return ingest.key_collisions(surrogate_keys(spark, data_dir))


def product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose review rows disagree on name or categories."""
    return ingest.product_conflicts(distinct_products(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten ratings in a defined order, for a quick look at the table."""
    return ingest.preview_rows(_ratings(spark, data_dir))


# ---------------------------------------------------------------- ratings


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table the ingest job wrote for this input (written on first use)."""
    return _ingested(spark, data_dir, "ratings").read("ratings")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog the ingest job wrote for this input (written on first use)."""
    return _ingested(spark, data_dir, "catalog").read("catalog")


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with repeated identical rows removed."""
    return ratings.distinct_ratings(_ratings(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rating count and mean rating."""
    return ratings.user_mean_rating(_ratings(spark, data_dir))


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean with their full sorted rating list."""
    return ratings.user_rating_history(_ratings(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings divided by their user's mean rating."""
    return ratings.normalize_ratings(_ratings(spark, data_dir))


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings at or above their own mean."""
    return ratings.liked_ratings(_ratings(spark, data_dir))


# ---------------------------------------------------------------- onboarding


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed onboarding answer, valid or rejected with a reason."""
    return onboarding.validate_answers(feed.answers(spark, data_dir))


def ingest_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users' ratings: the first valid answer per shown product."""
    return onboarding.ingest_new_ratings(feed.prompts(spark, data_dir), feed.answers(spark, data_dir))


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ratings and new users' ratings as one table."""
    return ratings.append_ratings(_ratings(spark, data_dir), ingest_new_ratings(spark, data_dir))


def product_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per product, the popularity measure."""
    return onboarding.product_rating_counts(_ratings(spark, data_dir))


def most_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-rated products, ranked."""
    return onboarding.most_rated_products(product_rating_counts(spark, data_dir))


def attach_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-rated products with their catalog names."""
    return onboarding.attach_product_names(most_rated_products(spark, data_dir), _catalog(spark, data_dir))


def sample_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five popular products shown to a new user (seeded sample)."""
    return onboarding.sample_popular_products(attach_product_names(spark, data_dir), n=5, seed=42)


def approx_most_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-rated products from bounded-memory frequency summaries."""
    return onboarding.approx_most_rated_products(_ratings(spark, data_dir))


def normalized_with_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings (reviews plus new users' answers), normalized by user mean."""
    return ratings.normalize_ratings(append_ratings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized ratings tagged train or test, 80/20 by (user, product) pair."""
    return ratings.train_test_split(normalized_with_new_users(spark, data_dir), seed=42)


# ---------------------------------------------------------------- neighbours


def _liked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    liked = ratings.liked_ratings(_ratings(spark, data_dir))
    return neighbors.liked_product_categories(liked, _catalog(spark, data_dir))


def liked_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each liked rating with its product's category array."""
    return _liked_categories(spark, data_dir)


def user_liked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's liked-product category arrays as one list."""
    return neighbors.user_liked_categories(_liked_categories(spark, data_dir))


def explode_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (user, category) row per category of each liked product."""
    return neighbors.explode_interests(_liked_categories(spark, data_dir))


def user_interest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and category, how often it occurs among liked products."""
    return neighbors.user_interest_vectors(_ratings(spark, data_dir), _catalog(spark, data_dir))


# ------------------------------------------------------------ written runs

_INPUTS = ("reviews", "prompts", "answers")


@functools.lru_cache(maxsize=1)
def _code_digest() -> str:
    """A digest of this package's source, so tables written by other code are not reused."""
    h = hashlib.md5()
    root = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(root.rglob("*.py")):
        h.update(str(path.relative_to(root)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identify an input by its files' paths, sizes and modification times,
    together with the code that computes from it."""
    h = hashlib.md5(_code_digest().encode())
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in _INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(feed.table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        h.update(str(qualified).encode())
        if fs.exists(path):
            files, found = fs.listFiles(path, True), []
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def run_for(spark: SparkSession, data_dir: str) -> jobs.Run:
    """The run that holds the written tables for the input in ``data_dir``.

    Queries over the same input share it: the first one writes the tables it
    needs, later ones find them committed and read them.
    """
    fp = _fingerprint(spark, data_dir)
    return jobs.Run(spark, job_folder(spark, "runs", fp), fp)


def _ingested(spark: SparkSession, data_dir: str, *names: str) -> jobs.Run:
    """The run with at least the named feed tables written (all by default)."""
    run = run_for(spark, data_dir)
    jobs.write_feed_tables(run, feed.reviews(spark, data_dir), *names)
    return run


def _onboarded(spark: SparkSession, data_dir: str) -> jobs.Run:
    run = _ingested(spark, data_dir, "ratings", "catalog")
    if not run.done("normalized"):
        jobs.onboard_new_users(run, feed.prompts(spark, data_dir), feed.answers(spark, data_dir))
    return run


def _trained(spark: SparkSession, data_dir: str) -> tuple[jobs.Run, object, DataFrame]:
    run = _onboarded(spark, data_dir)
    model, factors = jobs.train_als(run)
    return run, model, factors


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job (ratings, quarantine, catalog, collisions); return the ratings."""
    return _ingested(spark, data_dir).read("ratings")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog as the ingest job wrote it."""
    return _catalog(spark, data_dir)


def onboard_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run onboarding: new users' ratings appended once, all ratings normalized."""
    return _onboarded(spark, data_dir).read("normalized")


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted ALS factors (rank 4) of every training user and product."""
    _, _, factors = _trained(spark, data_dir)
    return factors


def scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out (user, product) pairs to score."""
    return als.scoring_pairs(ratings.train_test_split(_onboarded(spark, data_dir).read("normalized")))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions for the held-out pairs."""
    run = _onboarded(spark, data_dir)
    jobs.evaluate_als(run)
    return run.read("predictions")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out normalized ratings beside their predictions."""
    run = _onboarded(spark, data_dir)
    jobs.evaluate_als(run)
    return run.read("comparison")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the model and of always predicting 1.0."""
    return jobs.evaluate_als(_onboarded(spark, data_dir))


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ten best products by ALS score."""
    run = _onboarded(spark, data_dir)
    if not run.done("als_recommendations"):
        jobs.recommend_als(run)
    return run.read("als_recommendations")


def enrich_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ALS recommendations with catalog names and categories."""
    run = _onboarded(spark, data_dir)
    if not run.done("als_named_recommendations"):
        jobs.recommend_als(run)
    return run.read("als_named_recommendations")


def als_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ALS job end to end: named recommendations for every new user."""
    return enrich_recommendations(spark, data_dir)


def als_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ten best ALS products among those they have not rated."""
    run, _, factors = _trained(spark, data_dir)
    train = run.read("split").where(F.col("side") == "train")
    return als.recommend_for_users(factors, jobs.new_users(run), k=10, exclude=train)


def als_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ALS top ten for every user, for serving."""
    run, _, factors = _trained(spark, data_dir)
    if not run.done("als_all_users"):
        run.write(als.recommend_for_users(factors, k=10), "als_all_users")
    return run.read("als_all_users")


def als_planted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well ALS recovers a planted low-rank pattern on the real rating pairs."""
    checkpoint_root(spark)
    return als.planted_quality(_ratings(spark, data_dir), seed=42)


def neighbor_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood job end to end: named recommendations for every new user."""
    return _neighbor_run(spark, data_dir).read("neighbor_recommendations")


def all_users_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full neighbour graph: every user's ten most similar users."""
    run = _neighbor_run(spark, data_dir)
    if not run.done("neighbor_graph"):
        jobs.all_users_nearest(run)
    return run.read("neighbor_graph")


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline: both recommenders' lists for every new user."""
    run = run_for(spark, data_dir)
    return jobs.recommend_new_users(
        run, feed.reviews(spark, data_dir), feed.prompts(spark, data_dir), feed.answers(spark, data_dir)
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new user, how much the ALS and neighbourhood lists overlap."""
    run = _onboarded(spark, data_dir)
    if not run.done("als_recommendations"):
        jobs.recommend_als(run)
    if not run.done("neighbor_recommendations"):
        jobs.recommend_neighbors(run)
    return als.compare_lists(
        jobs.new_users(run), run.read("als_recommendations"), run.read("neighbor_recommendations")
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every data problem the ingest and onboarding jobs handle."""
    run = _ingested(spark, data_dir, "quarantine", "key_collisions", "product_conflicts")
    return quality.data_quality_report(
        run.read("quarantine"),
        run.read("key_collisions"),
        run.read("product_conflicts"),
        onboarding.validate_answers(feed.answers(spark, data_dir)),
    )


def _neighbor_run(spark: SparkSession, data_dir: str) -> jobs.Run:
    """The run after the neighbourhood job: vectors, neighbours and
    recommendations over all ratings, new users' answers included."""
    run = _onboarded(spark, data_dir)
    if not run.done("interest_vectors", "neighbors", "neighbor_recommendations"):
        jobs.recommend_neighbors(run)
    return run


def target_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interest vectors of the new users."""
    run = _neighbor_run(spark, data_dir)
    return neighbors.target_user_vectors(run.read("interest_vectors"), jobs.new_users(run))


def _similarity(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    run = _neighbor_run(spark, data_dir)
    vectors = run.read("interest_vectors")
    targets = neighbors.target_user_vectors(vectors, jobs.new_users(run))
    return neighbors.user_similarity(targets, vectors, metric=metric)


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap similarity of every user to each new user (positive pairs)."""
    return _similarity(spark, data_dir, "overlap")


def user_similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every user to each new user (positive pairs)."""
    return _similarity(spark, data_dir, "cosine")


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ten most similar users."""
    return _neighbor_run(spark, data_dir).read("neighbors")


def neighbor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-weighted mean of the neighbours' liked ratings per product."""
    run = _neighbor_run(spark, data_dir)
    liked = ratings.liked_ratings(ratings.append_ratings(run.read("ratings"), jobs.stored_new_ratings(run)))
    return neighbors.neighbor_scores(run.read("neighbors"), liked, run.read("catalog"))


def neighbor_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ten best neighbour-scored products, named."""
    return _neighbor_run(spark, data_dir).read("neighbor_recommendations")


def neighbor_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """As neighbor_recommend, without products the user has rated."""
    run = _neighbor_run(spark, data_dir)
    all_ratings = ratings.append_ratings(run.read("ratings"), jobs.stored_new_ratings(run))
    scores = neighbors.neighbor_scores(run.read("neighbors"), ratings.liked_ratings(all_ratings), run.read("catalog"), k=10, seen=all_ratings)
    return neighbors.neighbor_recommend_unseen(scores, all_ratings, run.read("catalog"))


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ten most similar users among a bounded candidate pool."""
    return neighbors.approx_nearest_users(_neighbor_run(spark, data_dir).read("interest_vectors"), k=10)


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest crawl of each review."""
    return ingest.current_reviews(feed.reviews(spark, data_dir))


def nearest_users_without_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's ten most similar other users."""
    run = _neighbor_run(spark, data_dir)
    vectors = run.read("interest_vectors")
    targets = neighbors.target_user_vectors(vectors, jobs.new_users(run))
    return neighbors.nearest_users(targets, vectors, k=10, include_self=False)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most liked by the same users as each product, named."""
    run = _ingested(spark, data_dir, "ratings", "catalog")
    if not run.done("similar_products"):
        jobs.list_similar_products(run)
    return run.read("similar_products")


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation error of each rank and regularization of the factor model, and the choice."""
    run = _onboarded(spark, data_dir)
    if not run.done("tuned_factors", "tuning"):
        jobs.choose_factor_model(run)
    return run.read("tuning")


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each recommender brings back a new user's hidden favourite."""
    run = _ingested(spark, data_dir, "ratings", "catalog")
    if not run.done("hit_rates"):
        jobs.measure_hit_rates(run, ingest_new_ratings(spark, data_dir))
    return run.read("hit_rates")
