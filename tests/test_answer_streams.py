"""Streams of onboarding answers end equal to the batch results, whatever the order, repeats and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starling.operators import als, ingest, neighbors, onboarding, ratings
from starling.plans import feed
from starling.streaming import answers as answer_streams
from tests.helpers import bag


@pytest.fixture(scope="module")
def given(spark, data_root):
    path = f"{data_root}/sf0.01"
    reviews = feed.reviews(spark, path)
    return {
        "prompts": feed.prompts(spark, path).cache(),
        "answers": feed.answers(spark, path).cache(),
        "ratings": ingest.load_ratings(reviews).cache(),
        "catalog": ingest.load_products(reviews).cache(),
    }


def deliver(answers, start) -> str:
    """Land the answers in two parts, late ones first and the first part twice; the stream stops and restarts between them."""
    root = tempfile.mkdtemp(prefix="starling-answers-")
    late = F.pmod(F.xxhash64("answer_id"), F.lit(2)) == 0
    for part in (late, ~late, late):
        answers.where(part).orderBy(F.desc("answered_at")).write.mode("append").parquet(f"{root}/in")
        start(f"{root}/in", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return f"{root}/out"


def test_ratings_and_rejections_are_kept_once(spark, given):
    out = deliver(given["answers"], lambda *folders: answer_streams.start_answer_ingest(spark, given["prompts"], *folders))
    expected = onboarding.ingest_new_ratings(given["prompts"], given["answers"]).collect()
    assert expected and bag(answer_streams.current_new_ratings(spark, out).collect()) == bag(expected)
    rejected = onboarding.rejected_answers(given["answers"]).collect()
    assert rejected and bag(answer_streams.rejected_answers(spark, out).collect()) == bag(rejected)


def test_neighbor_lists_equal_those_of_all_answers(spark, given):
    def start(*folders):
        return answer_streams.start_neighbor_refresh(spark, given["prompts"], given["ratings"], given["catalog"], *folders)

    out = deliver(given["answers"], start)
    new = onboarding.ingest_new_ratings(given["prompts"], given["answers"])
    everything = ratings.append_ratings(given["ratings"], new)
    expected = neighbors.recommend_by_neighbors(everything, given["catalog"], new)["recommendations"].collect()
    got = answer_streams.latest(spark, f"{out}/neighbor_recommendations", "user_id int")
    assert expected and bag(got.collect()) == bag(expected)


def test_only_lists_that_a_batch_can_change_are_searched_again(spark, given, monkeypatch):
    searched = []
    search = answer_streams.neighbors.nearest_users

    def nearest_users(targets, candidates, **options):
        searched.append((targets.select("user_id").distinct().count(), candidates.select("user_id").distinct().count()))
        return search(targets, candidates, **options)

    monkeypatch.setattr(answer_streams.neighbors, "nearest_users", nearest_users)
    root = tempfile.mkdtemp(prefix="starling-answers-")
    everyone = [r.id for r in given["answers"].select("id").distinct().orderBy("id").collect()]
    for late in (False, True):  # the last user answers after all others
        given["answers"].where((F.col("id") == everyone[-1]) == late).write.mode("append").parquet(f"{root}/in")
        answer_streams.start_neighbor_refresh(spark, given["prompts"], given["ratings"], given["catalog"], f"{root}/in", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    (first, _), _, (again, _), (others, compared) = searched
    assert first > 10 * again > 0 and again + others == first + 1 and compared == 1
    everything = ratings.append_ratings(given["ratings"], onboarding.ingest_new_ratings(given["prompts"], given["answers"]))
    expected = neighbors.recommend_by_neighbors(everything, given["catalog"], answer_streams.current_new_ratings(spark, f"{root}/out"))["recommendations"]
    assert bag(answer_streams.latest(spark, f"{root}/out/neighbor_recommendations", "user_id int").collect()) == bag(expected.collect())


def test_factor_model_lists_cover_every_new_user(spark, given):
    model = als.fit_als(ratings.normalize_ratings(given["ratings"]))
    items = model.itemFactors.select(F.col("id").alias("product_id"), "features").cache()
    out = deliver(given["answers"], lambda *folders: answer_streams.start_als_refresh(spark, given["prompts"], given["ratings"], items, *folders))
    got = answer_streams.latest(spark, f"{out}/als_recommendations", "user_id int").groupBy("user_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    lists = {row.user_id: row.ranks for row in got.collect()}
    users = {row.user_id for row in onboarding.ingest_new_ratings(given["prompts"], given["answers"]).collect()}
    assert users and lists == dict.fromkeys(users, list(range(1, 11)))
