"""The recommender on an eleven-row feed whose answers were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from starling.functions import java_string_hash
from starling.operators import ingest, neighbors, onboarding, ratings
from tests.helpers import review_rows

# Made-up reviews: user, product name, product key, categories, stars.
GOLDEN = [
    ("u1", "Tablet", "A1", "Electronics,Media", "5"),
    ("u1", "Battery", "A2", "Health", "3"),
    ("u1", "Speaker", "A3", "Electronics", "4"),
    ("u2", "Tablet", "A1", "Electronics,Media", "4"),
    ("u2", "Battery", "A2", "Health", "1"),
    ("u2", "Speaker", "A3", "Electronics", "5"),
    ("u2", "Case", "A4", "Office,Electronics", "5"),
    ("u3", "Battery", "A2", "Health", "5"),
    ("u3", "Battery", "A2", "Health", "4"),
    ("u3", "Case", "A4", "Office,Electronics", "2"),
    ("u4", "Tablet", "A1", "Electronics,Media", "3"),
]

U = {f"u{i}": 3675 + i for i in range(1, 5)}
P = {f"A{i}": 2063 + i for i in range(1, 5)}


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        {"id": u, "name": n, "asins": a, "primary_categories": c, "review_rating": r, "date_added": "x",
         "date_updated": "x", "source_urls": "x"}
        for u, n, a, c, r in GOLDEN
    ]
    return review_rows(spark, rows)


@pytest.fixture(scope="module")
def tables(feed):
    r = ingest.load_ratings(feed).cache()
    cat = ingest.load_products(feed).cache()
    vec = neighbors.user_interest_vectors(r, cat).cache()
    return r, cat, vec


def test_keys(spark, feed):
    got = {(row.role, row.text): row.key for row in ingest.surrogate_keys(feed).collect()}
    for u, k in U.items():
        assert got[("user", u)] == k
    for p, k in P.items():
        assert got[("product", p)] == k


def test_catalog_and_popularity(tables):
    r, cat, _ = tables
    assert cat.count() == 4
    top = onboarding.most_rated_products(onboarding.product_rating_counts(r)).orderBy("rank").collect()
    assert [(t.product_id, t.n_ratings) for t in top] == [(P["A2"], 4), (P["A1"], 3), (P["A3"], 2), (P["A4"], 2)]


def test_means_normalization_and_likes(tables):
    r, _, _ = tables
    means = {m.user_id: m.mean_rating for m in ratings.user_mean_rating(r).collect()}
    assert means[U["u1"]] == pytest.approx(4.0)
    assert means[U["u2"]] == pytest.approx(3.75)
    assert means[U["u3"]] == pytest.approx(11 / 3)
    assert means[U["u4"]] == pytest.approx(3.0)
    norm = ratings.normalize_ratings(r).where(F.col("user_id") == U["u2"]).orderBy("product_id").collect()
    assert [round(x.normalized, 6) for x in norm] == [1.066667, 0.266667, 1.333333, 1.333333]
    liked = sorted((x.user_id, x.product_id) for x in ratings.liked_ratings(r).collect())
    expected = sorted(
        [(U["u1"], P["A1"]), (U["u1"], P["A3"]), (U["u2"], P["A1"]), (U["u2"], P["A3"]), (U["u2"], P["A4"]),
         (U["u3"], P["A2"]), (U["u3"], P["A2"]), (U["u4"], P["A1"])]
    )
    assert liked == expected


def test_interest_vectors_use_a_deduplicated_catalog(tables):
    _, _, vec = tables
    got = {(v.user_id, v.category): v.n for v in vec.collect()}
    assert got[(U["u1"], "Electronics")] == 2 and got[(U["u1"], "Media")] == 1
    assert got[(U["u2"], "Electronics")] == 3 and got[(U["u2"], "Office")] == 1
    assert got[(U["u3"], "Health")] == 2
    assert got[(U["u4"], "Electronics")] == 1 and got[(U["u4"], "Media")] == 1


OVERLAP = {
    "u1": {"u1": 2.071068, "u2": 2.332042, "u4": 1.365270},
    "u2": {"u1": 2.725623, "u2": 2.947441, "u4": 1.711199},
    "u3": {"u3": 2.828427},
    "u4": {"u1": 1.365270, "u2": 1.464102, "u4": 1.000000},
}


def test_overlap_similarity_matrix(tables):
    _, _, vec = tables
    sims = neighbors.user_similarity(vec, vec).collect()
    inv = {v: k for k, v in U.items()}
    got = {}
    for s in sims:
        got.setdefault(inv[s.user_id], {})[inv[s.neighbor_id]] = round(s.similarity, 6)
    assert got == OVERLAP


def test_cosine_row(tables):
    _, _, vec = tables
    target = vec.where(F.col("user_id") == U["u1"])
    rows = neighbors.user_similarity(target, vec, "cosine").collect()
    got = {s.neighbor_id: round(s.similarity, 6) for s in rows}
    assert got == {U["u1"]: 1.0, U["u2"]: 0.94388, U["u4"]: 0.948683}
    assert [s.similarity for s in rows if s.neighbor_id == U["u1"]] == [1.0]
    assert max(s.similarity for s in rows) <= 1.0


@pytest.mark.parametrize(
    "k,expected_neighbors,expected_recs",
    [
        (2, ["u2", "u1"], [("A4", 5.0), ("A3", 4.529635), ("A1", 4.470365)]),
        (3, ["u2", "u1", "u4"], [("A4", 5.0), ("A3", 4.529635), ("A1", 4.122356)]),
    ],
)
def test_neighbors_and_recommendations(tables, k, expected_neighbors, expected_recs):
    r, cat, vec = tables
    target = vec.where(F.col("user_id") == U["u1"])
    near = neighbors.nearest_users(target, vec, k=k)
    inv_u = {v: k_ for k_, v in U.items()}
    assert [inv_u[x.neighbor_id] for x in near.orderBy("rank").collect()] == expected_neighbors
    scores = neighbors.neighbor_scores(near, ratings.liked_ratings(r), cat)
    recs = neighbors.neighbor_recommend(scores, cat).orderBy("rank").collect()
    inv_p = {v: k_ for k_, v in P.items()}
    assert [(inv_p[x.product_id], round(x.score, 6)) for x in recs] == expected_recs


def test_zero_mean_gives_null_and_thirteen_fives_all_liked(spark):
    rows = [(1, 10, 0.0), (1, 11, 0.0)] + [(2, 20 + i, 5.0) for i in range(13)]
    r = spark.createDataFrame(rows, "user_id int, product_id int, rating double")
    norm = ratings.normalize_ratings(r).where(F.col("user_id") == 1).collect()
    assert [x.normalized for x in norm] == [None, None]
    assert ratings.liked_ratings(r).where(F.col("user_id") == 2).count() == 13


def test_hash_collisions_are_reported(spark):
    feed = review_rows(spark, [
        {"id": "Aa", "asins": "X", "review_rating": "5"},
        {"id": "BB", "asins": "X", "review_rating": "4"},
    ])
    col = ingest.key_collisions(ingest.surrogate_keys(feed)).collect()
    assert [(c.role, c.key, c.n_texts, c.texts) for c in col] == [("user", 2112, 2, ["Aa", "BB"])]
    merged = ingest.load_ratings(feed).select(java_string_hash(F.lit("Aa")).alias("k"), "user_id").distinct().collect()
    assert len(merged) == 1 and merged[0].user_id == 2112


def test_strict_ingest_raises_on_unusable_rows(spark):
    feed = review_rows(spark, [{"id": "u1", "asins": "A1", "review_rating": "five"}])
    with pytest.raises(ValueError, match="not a number"):
        ingest.load_ratings(feed, strict=True)


def test_nearest_users_without_self(tables):
    _, _, vec = tables
    target = vec.where(F.col("user_id") == U["u1"])
    near = neighbors.nearest_users(target, vec, k=2, include_self=False).orderBy("rank").collect()
    assert [(x.rank, x.neighbor_id) for x in near] == [(1, U["u2"]), (2, U["u4"])]
