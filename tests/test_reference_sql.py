"""Each query against its DuckDB SQL, on the test tables and the odd rows."""

import duckdb
import pytest

from starling.operators import ingest_sql, neighbors_sql, onboarding_sql, quality_sql, ratings_sql
from starling.plans import entrypoints as E
from tests.helpers import bag

CASES = [
    (E.read_reviews, ingest_sql.READ_REVIEWS_SQL),
    (E.surrogate_keys, ingest_sql.SURROGATE_KEYS_SQL),
    (E.split_categories, ingest_sql.SPLIT_CATEGORIES_SQL),
    (E.cast_ratings, ingest_sql.CAST_RATINGS_SQL),
    (E.load_ratings, ingest_sql.LOAD_RATINGS_SQL),
    (E.load_ratings_by_username, ingest_sql.LOAD_RATINGS_BY_USERNAME_SQL),
    (E.review_quarantine, ingest_sql.REVIEW_QUARANTINE_SQL),
    (E.distinct_products, ingest_sql.DISTINCT_PRODUCTS_SQL),
    (E.catalog, ingest_sql.LOAD_PRODUCTS_SQL),
    (E.product_categories, ingest_sql.PRODUCT_CATEGORIES_SQL),
    (E.key_collisions, ingest_sql.KEY_COLLISIONS_SQL),
    (E.product_conflicts, ingest_sql.PRODUCT_CONFLICTS_SQL),
    (E.preview_rows, ingest_sql.PREVIEW_ROWS_SQL),
    (E.validate_ratings, onboarding_sql.VALIDATE_RATINGS_SQL),
    (E.ingest_new_ratings, onboarding_sql.INGEST_NEW_RATINGS_SQL),
    (E.product_rating_counts, onboarding_sql.PRODUCT_RATING_COUNTS_SQL),
    (E.most_rated_products, onboarding_sql.MOST_RATED_PRODUCTS_SQL),
    (E.attach_product_names, onboarding_sql.ATTACH_PRODUCT_NAMES_SQL),
    (E.sample_popular_products, onboarding_sql.SAMPLE_POPULAR_PRODUCTS_SQL),
    (E.distinct_ratings, ratings_sql.DISTINCT_RATINGS_SQL),
    (E.user_mean_rating, ratings_sql.USER_MEAN_RATING_SQL),
    (E.user_rating_history, ratings_sql.USER_RATING_HISTORY_SQL),
    (E.normalize_ratings, ratings_sql.NORMALIZE_RATINGS_SQL),
    (E.liked_ratings, ratings_sql.LIKED_RATINGS_SQL),
    (E.append_ratings, ratings_sql.APPEND_RATINGS_SQL),
    (E.train_test_split, ratings_sql.TRAIN_TEST_SPLIT_SQL),
    (E.liked_product_categories, neighbors_sql.LIKED_PRODUCT_CATEGORIES_SQL),
    (E.user_liked_categories, neighbors_sql.USER_LIKED_CATEGORIES_SQL),
    (E.explode_interests, neighbors_sql.EXPLODE_INTERESTS_SQL),
    (E.user_interest_vectors, neighbors_sql.USER_INTEREST_VECTORS_SQL),
    (E.target_user_vectors, neighbors_sql.TARGET_USER_VECTORS_SQL),
    (E.user_similarity, neighbors_sql.USER_SIMILARITY_SQL),
    (E.user_similarity_cosine, neighbors_sql.USER_SIMILARITY_COSINE_SQL),
    (E.nearest_users, neighbors_sql.NEAREST_USERS_SQL),
    (E.neighbor_scores, neighbors_sql.NEIGHBOR_SCORES_SQL),
    (E.neighbor_recommend, neighbors_sql.NEIGHBOR_RECOMMEND_SQL),
    (E.neighbor_recommend_unseen, neighbors_sql.NEIGHBOR_RECOMMEND_UNSEEN_SQL),
    (E.all_users_nearest, neighbors_sql.ALL_USERS_NEAREST_SQL),
    (E.similar_products, neighbors_sql.SIMILAR_PRODUCTS_SQL),
    (E.data_quality_report, quality_sql.DATA_QUALITY_REPORT_SQL),
]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("reviews", "prompts", "answers"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    path = f"{data_root}/{folder}"
    got = bag(query(spark, path).collect())
    expected = bag(_duck(path, sql))
    assert got == expected
