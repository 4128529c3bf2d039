"""DuckDB SQL stating the results of the ingest queries, over a view ``reviews``.

Each constant states the same result as its operator without Spark; the
tests run both and compare.
"""

from starling.functions.sql_text import (
    catalog_cte,
    java_hash_sql,
    rating_reason_sql,
    rating_value_sql,
    ratings_cte,
    split_categories_sql,
)
from starling.sources.reviews import REVIEW_COLUMNS

_COLS = ", ".join(REVIEW_COLUMNS)

READ_REVIEWS_SQL = f"SELECT {_COLS} FROM reviews"

LOAD_RATINGS_SQL = f"WITH {ratings_cte('id')} SELECT user_id, product_id, rating FROM ratings"

LOAD_RATINGS_BY_USERNAME_SQL = (
    f"WITH {ratings_cte('review_username')} SELECT user_id, product_id, rating FROM ratings"
)

REVIEW_QUARANTINE_SQL = (
    f"SELECT {_COLS}, CASE WHEN id IS NULL THEN 'missing id' WHEN asins IS NULL THEN 'missing asins' "
    f"WHEN review_rating IS NULL THEN 'missing rating' ELSE {rating_reason_sql('review_rating')} END AS reason "
    f"FROM reviews WHERE id IS NULL OR asins IS NULL OR ({rating_reason_sql('review_rating')}) IS NOT NULL"
)

CAST_RATINGS_SQL = (
    f"SELECT text, {rating_value_sql('text')} AS rating, {rating_reason_sql('text')} AS reason "
    "FROM (SELECT DISTINCT review_rating AS text FROM reviews)"
)

SPLIT_CATEGORIES_SQL = (
    f"SELECT text, {split_categories_sql('text')} AS categories "
    "FROM (SELECT DISTINCT primary_categories AS text FROM reviews WHERE primary_categories IS NOT NULL)"
)

SURROGATE_KEYS_SQL = (
    f"SELECT role, text, {java_hash_sql('text')} AS key FROM ("
    "SELECT DISTINCT 'user' AS role, id AS text FROM reviews WHERE id IS NOT NULL "
    "UNION SELECT DISTINCT 'product', asins FROM reviews WHERE asins IS NOT NULL)"
)

KEY_COLLISIONS_SQL = (
    f"WITH k AS ({SURROGATE_KEYS_SQL}) "
    "SELECT role, key, CAST(count(*) AS BIGINT) AS n_texts, list_sort(list(text)) AS texts "
    "FROM k GROUP BY role, key HAVING count(*) >= 2"
)

DISTINCT_PRODUCTS_SQL = f"WITH {catalog_cte()} SELECT product_id, name, categories FROM descriptions"

LOAD_PRODUCTS_SQL = f"WITH {catalog_cte()} SELECT product_id, name, categories FROM catalog"

PRODUCT_CATEGORIES_SQL = f"WITH {catalog_cte()} SELECT product_id, categories FROM catalog"

PRODUCT_CONFLICTS_SQL = (
    f"WITH {catalog_cte()} SELECT d.product_id, CAST(count(*) AS BIGINT) AS n_variants, "
    "list_sort(list(DISTINCT d.name)) AS names, any_value(c.name) AS chosen_name "
    "FROM descriptions d JOIN catalog c ON d.product_id = c.product_id "
    "GROUP BY d.product_id HAVING count(*) >= 2"
)

PREVIEW_ROWS_SQL = (
    f"WITH {ratings_cte('id')} SELECT CAST(row_number() OVER (ORDER BY user_id, product_id, rating) AS INTEGER) AS pos, "
    "user_id, product_id, rating FROM ratings ORDER BY user_id, product_id, rating LIMIT 10"
)
