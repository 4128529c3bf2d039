"""Onboarding answers as a stream: new users' ratings and recommendations kept current.

Answers arrive in any order, late and repeated.  Each micro-batch's valid
answers about shown products are merged into a stored table of winning
answers per ``(id, asins)``: the earliest ``answered_at``, then smallest
``answer_id``.  A minimum does not depend on arrival order, so a late
earlier answer still wins and repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions import answer_check, java_string_hash
from starling.operators import neighbors, ratings
from starling.plans import tables
from starling.session import checkpoint_root, empty_frame
from starling.sources.onboarding import ANSWER_SCHEMA
from starling.streaming import tables as sinks

WINNER_SCHEMA = "id string, asins string, best struct<answered_at: timestamp, answer_id: bigint, value: int>"
NEAREST_SCHEMA = "user_id int, rank int, neighbor_id int, similarity double, given bigint"
RECOMMENDED_SCHEMA = "user_id int, rank int, product_id int, name string, score double"


def answer_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ANSWER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _merge_winners(batch: DataFrame, prompts: DataFrame, out_dir: str, batch_id: int) -> None:
    """Fold a batch into the winners table and the table of rejected answers.

    Both writes are versions named by the batch id, so a replayed batch
    skips whatever it already committed.  Rejections are kept by answer, so
    one that is delivered again is reported once.
    """
    chk = answer_check("answer")
    checked = batch.select(
        "answer_id", "id", "asins", "answered_at", chk["rating"].alias("value"), chk["reason"].alias("reason")
    )
    rejected = checked.where(F.col("reason").isNotNull()).select("answer_id", "reason")

    def keep_one(current, new):
        rows = new if current is None else current.unionByName(new)
        return rows.groupBy("answer_id").agg(F.min("reason").alias("reason"))

    sinks.merge_batch(rejected, f"{out_dir}/rejected_answers", ["answer_id"], batch_id, keep_one)
    valid = checked.where(F.col("reason").isNull()).join(prompts.select("id", "asins"), ["id", "asins"], "left_semi")
    fresh = valid.select("id", "asins", F.struct("answered_at", "answer_id", "value").alias("best"))

    def keep_earliest(current, new):
        rows = new if current is None else current.unionByName(new)
        return rows.groupBy("id", "asins").agg(F.min("best").alias("best"))

    sinks.merge_batch(fresh, f"{out_dir}/answer_winners", ["id", "asins"], batch_id, keep_earliest)


def current_new_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """New users' ratings as of the last committed batch."""
    winners = sinks.read_upserted(spark, f"{out_dir}/answer_winners", WINNER_SCHEMA)
    return winners.select(
        java_string_hash("id").alias("user_id"),
        java_string_hash("asins").alias("product_id"),
        F.col("best.value").cast("double").alias("rating"),
    )


def rejected_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected answer so far, once, with the reason."""
    return sinks.read_upserted(spark, f"{out_dir}/rejected_answers", "answer_id bigint, reason string")


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_answer_ingest(
    spark: SparkSession, prompts: DataFrame, source_dir: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Upsert new users' ratings by (user, product) as answers arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_winners(batch, prompts, out_dir, batch_id)

    return _start(answer_stream(spark, source_dir, max_files).writeStream.foreachBatch(write_batch),
                  checkpoint, available_now)


def _before(spark: SparkSession, table: str, version: str, schema: str) -> DataFrame:
    """The rows of the newest committed version of ``table`` that is older than ``version``."""
    earlier = {v: folder for v, folder in tables.committed_versions(spark, table).items() if v < version}
    return spark.read.schema(schema).parquet(earlier[max(earlier)]) if earlier else empty_frame(spark, schema)


def _digest(*given: DataFrame) -> int:
    """A number that tells whether some tables hold the same rows as before, in any order."""
    sums = [df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.count("*")).first() for df in given]
    return hash(tuple((int(total or 0), n) for total, n in sums)) % 2**62


def _refresh_nearest(old: DataFrame, changed: DataFrame, targets: DataFrame, reviewers: DataFrame) -> DataFrame:
    """The nearest users of all new users (vectors ``targets``) after those of ``changed`` changed.

    Users who changed, or had one who did among their ``old`` neighbours, are
    compared with everyone.  The others' lists can only have gained users who
    changed, so they are compared with these alone.
    """
    moved = old.join(changed.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_semi").select("user_id")
    stale = changed.union(moved).distinct().checkpoint()
    anew = neighbors.nearest_users(targets.join(stale, "user_id", "left_semi"), reviewers.unionByName(targets))
    rest = targets.join(stale, "user_id", "left_anti")
    gained = neighbors.nearest_users(rest, targets.join(changed, "user_id", "left_semi"))
    kept = old.join(stale, "user_id", "left_anti").select(gained.columns).unionByName(gained)
    return anew.unionByName(neighbors.rank_nearest(kept))


def start_neighbor_refresh(
    spark: SparkSession, prompts: DataFrame, review_ratings: DataFrame, catalog: DataFrame,
    source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True, max_files: int | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Keep every new user's neighbourhood recommendations current.

    After a batch, neighbours are searched for users with new answers and for
    those they are neighbours of (see ``_refresh_nearest``), and products are
    scored again for users whose neighbours changed in any way.  Other users'
    rows are copied to the tables' new versions, so shrunken lists leave no
    stale rows.  ``review_ratings`` and ``catalog`` are static tables: the
    reviewers' interests and liked ratings are computed once, as the stream
    starts.  If they aren't what stored lists were made from, all lists are
    made anew.
    """
    checkpoint_root(spark)
    vectors = neighbors.user_interest_vectors(review_ratings, catalog).checkpoint()
    liked = ratings.liked_ratings(review_ratings).checkpoint()
    given = _digest(vectors, liked, catalog)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_winners(batch, prompts, out_dir, batch_id)
        table, lists = f"{out_dir}/neighbor_recommendations", f"{out_dir}/nearest_users"
        version = sinks.batch_version(spark, table, batch_id)
        if tables.is_committed(spark, table, version):
            return
        new = current_new_ratings(spark, out_dir).checkpoint()
        users = new.select("user_id").distinct()
        theirs = ratings.append_ratings(review_ratings.join(users, "user_id", "left_semi"), new)
        targets = neighbors.user_interest_vectors(theirs, catalog).checkpoint()
        old = _before(spark, lists, version, NEAREST_SCHEMA).where(F.col("given") == given).drop("given")
        listed = _before(spark, table, version, RECOMMENDED_SCHEMA).join(old.select("user_id").distinct(), "user_id", "left_semi")
        answered = batch.select(java_string_hash("id").alias("user_id"))
        unknown = users.join(old, "user_id", "left_anti")
        changed = users.join(answered.union(unknown), "user_id", "left_semi").checkpoint()
        near = _refresh_nearest(old, changed, targets, vectors.join(users, "user_id", "left_anti"))
        tables.write_version(near.withColumn("given", F.lit(given)), lists, version)
        near = tables.read_latest(spark, lists, version).drop("given")
        near_changed = old.unionByName(near).join(changed.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_semi")
        touched = changed.union(near_changed.select("user_id")).distinct().checkpoint()
        all_liked = liked.join(users, "user_id", "left_anti").unionByName(ratings.liked_ratings(theirs))
        scores = neighbors.neighbor_scores(near.join(touched, "user_id", "left_semi"), all_liked, catalog, k)
        fresh = neighbors.neighbor_recommend(scores, catalog, k)
        sinks.replace_batch(fresh.unionByName(listed.join(touched, "user_id", "left_anti")), table, batch_id)

    return _start(answer_stream(spark, source_dir, max_files).writeStream.foreachBatch(write_batch),
                  checkpoint, available_now)


def latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not tables.committed_versions(spark, table):
        return empty_frame(spark, schema)
    return tables.read_latest(spark, table)


def start_als_refresh(
    spark: SparkSession, prompts: DataFrame, review_ratings: DataFrame, item_factors: DataFrame,
    source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True, max_files: int | None = None,
    k: int = 10, reg: float = 0.01,
) -> StreamingQuery:
    """Keep new users' factor-model recommendations current as answers arrive.

    The product factors of a model fitted on the review ratings stay fixed;
    after each batch, every new user is folded in (the ALS user step over
    their normalized ratings) and scored against all products.
    """
    from starling.operators.fold_in import fold_in_users, top_products_by_dot

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_winners(batch, prompts, out_dir, batch_id)
        table = f"{out_dir}/als_recommendations"
        if tables.is_committed(spark, table, sinks.batch_version(spark, table, batch_id)):
            return
        new = current_new_ratings(spark, out_dir)
        users = new.select("user_id").distinct()
        theirs = ratings.append_ratings(review_ratings.join(users, "user_id", "left_semi"), new)
        factors = fold_in_users(ratings.normalize_ratings(theirs).where(F.col("normalized").isNotNull()),
                                item_factors, reg=reg)
        sinks.replace_batch(top_products_by_dot(factors, item_factors, k=k), table, batch_id)

    return _start(answer_stream(spark, source_dir, max_files).writeStream.foreachBatch(write_batch),
                  checkpoint, available_now)
