"""Jobs: outputs survive a failed step, reruns resume, new answers are appended once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.plans import entrypoints, feed, jobs, tables
from tests.helpers import bag


def _folders(root: str) -> set[str]:
    found = set()
    for dirpath, dirnames, _ in os.walk(root):
        for d in dirnames:
            if "-" in d and not d.startswith("_"):
                found.add(os.path.join(dirpath, d))
    return found


def test_failed_step_keeps_outputs_and_rerun_resumes(spark, data_root, monkeypatch):
    path = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="starling-jobs-")
    run = jobs.Run(spark, out, "r1")
    inputs = (feed.reviews(spark, path), feed.prompts(spark, path), feed.answers(spark, path))

    def broken(_run, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "recommend_neighbors", broken)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.recommend_new_users(run, *inputs)
    assert run.done("ratings", "quarantine", "catalog", "normalized")
    assert not run.done("neighbor_recommendations")
    before = _folders(out)
    monkeypatch.undo()

    result = jobs.recommend_new_users(run, *inputs)
    after = _folders(out)
    assert before <= after
    assert {os.path.basename(os.path.dirname(p)) for p in after - before} >= {
        "neighbor_recommendations", "recommendations"}
    assert "ratings" not in {os.path.basename(os.path.dirname(p)) for p in after - before}

    fresh = jobs.recommend_new_users(jobs.Run(spark, tempfile.mkdtemp(prefix="starling-jobs-"), "r1"), *inputs)
    nb = F.col("method") == "neighbor"
    assert bag(result.where(nb).collect()) == bag(fresh.where(nb).collect())
    assert result.where(~nb).count() == fresh.where(~nb).count()

    again = jobs.recommend_new_users(run, *inputs)
    assert _folders(out) == after
    assert bag(again.collect()) == bag(result.collect())


def test_a_query_writes_only_the_feed_tables_it_needs(spark, data_root):
    folder = tempfile.mkdtemp(prefix="starling-feed-")
    feed.reviews(spark, f"{data_root}/sf0.001").write.parquet(f"{folder}/reviews.parquet")
    counted = entrypoints.product_rating_counts(spark, folder)
    run = entrypoints.run_for(spark, folder)
    assert counted.count() > 0 and run.done("ratings")
    assert not any(run.done(name) for name in jobs.FEED_TABLES if name != "ratings")
    entrypoints.ingest_reviews(spark, folder)
    assert run.done(*jobs.FEED_TABLES)
    # Rows added anywhere below the folder make it another input.
    feed.reviews(spark, f"{data_root}/sf0.001").write.mode("append").parquet(f"{folder}/reviews.parquet")
    assert entrypoints.run_for(spark, folder).run_id != run.run_id


def test_new_answers_are_appended_once(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="starling-jobs-")
    reviews, prompts, answers = feed.reviews(spark, path), feed.prompts(spark, path), feed.answers(spark, path)
    # The first run sees only the answers of half the users.
    half = answers.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    first = jobs.Run(spark, out, "r1")
    jobs.ingest_reviews(first, reviews)
    jobs.onboard_new_users(first, prompts, half)
    n_first = jobs.stored_new_ratings(first).count()

    same = jobs.Run(spark, out, "r2")
    jobs.ingest_reviews(same, reviews)
    jobs.onboard_new_users(same, prompts, half)
    assert jobs.stored_new_ratings(same).count() == n_first

    more = jobs.Run(spark, out, "r3")
    jobs.ingest_reviews(more, reviews)
    normalized = jobs.onboard_new_users(more, prompts, answers)
    stored = jobs.stored_new_ratings(more)
    assert stored.count() == stored.select("user_id", "product_id").distinct().count()
    from starling.operators import onboarding

    assert bag(stored.collect()) == bag(onboarding.ingest_new_ratings(prompts, answers).collect())
    assert normalized.count() == more.read("ratings").count() + stored.count()
    assert tables.committed_versions(spark, f"{out}/new_ratings").keys() == {"r1", "r2", "r3"}
