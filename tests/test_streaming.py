"""The review stream survives a failure in the middle of a micro-batch."""

import tempfile

from pyspark.sql import functions as F

from starling.operators import ingest
from starling.plans import feed, tables
from starling.streaming import reviews as review_streams
from starling.streaming import tables as sinks
from tests.helpers import bag


def test_stream_resumes_after_failure_without_loss_or_duplicates(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    reviews = feed.reviews(spark, path)
    root = tempfile.mkdtemp(prefix="starling-stream-")
    source, out, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    cols = [F.col(c) for c in reviews.columns]
    part = F.pmod(F.xxhash64(*cols), F.lit(2))
    reviews.where(part == 0).write.parquet(source, mode="append")

    real = sinks.append_batch
    calls = {"n": 0}

    def failing(df, table, batch_id):
        if table.endswith("quarantine") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("lost the executor")
        real(df, table, batch_id)

    monkeypatch.setattr(sinks, "append_batch", failing)
    query = review_streams.start_review_ingest(spark, source, out, checkpoint)
    try:
        query.awaitTermination()
        failed = False
    except Exception:
        failed = True
    assert failed
    # The first batch's ratings were committed before the failure.
    assert tables.committed_versions(spark, f"{out}/ratings")
    monkeypatch.undo()

    review_streams.start_review_ingest(spark, source, out, checkpoint).awaitTermination()
    reviews.where(part == 1).write.parquet(source, mode="append")
    review_streams.start_review_ingest(spark, source, out, checkpoint).awaitTermination()

    got = tables.read_all(spark, f"{out}/ratings", "user_id int, product_id int, rating double")
    assert bag(got.collect()) == bag(ingest.load_ratings(reviews).collect())
    bad = tables.read_all(spark, f"{out}/quarantine", ", ".join(f"{c} string" for c in reviews.columns + ["reason"]))
    assert bad.count() == ingest.review_quarantine(reviews).count()


def test_a_new_checkpoint_adds_to_the_stored_rows(spark, data_root):
    reviews = feed.reviews(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="starling-stream-")
    part = F.pmod(F.xxhash64("id", "asins"), F.lit(2))
    for i in (0, 1):
        reviews.where(part == i).write.parquet(f"{root}/in{i}")
        for start in (review_streams.start_review_ingest, review_streams.start_product_rating_counts, review_streams.start_user_means):
            start(spark, f"{root}/in{i}", f"{root}/out", f"{root}/{start.__name__}{i}").awaitTermination()
    expected = ingest.load_ratings(reviews)
    got = tables.read_all(spark, f"{root}/out/ratings", "user_id int, product_id int, rating double")
    assert bag(got.collect()) == bag(expected.collect())
    counts = review_streams.read_product_counts(spark, f"{root}/out")
    assert bag(counts.collect()) == bag(expected.groupBy("product_id").count().collect())
    means = review_streams.read_user_means(spark, f"{root}/out").select("user_id", "mean_rating")
    assert bag(means.collect()) == bag(expected.groupBy("user_id").avg("rating").collect())
