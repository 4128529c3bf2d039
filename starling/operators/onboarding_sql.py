"""DuckDB SQL stating the results of the onboarding queries."""

from starling.functions.sql_text import (
    answer_reason_sql,
    answer_value_sql,
    catalog_cte,
    new_ratings_cte,
    pair_fraction_sql,
    ratings_cte,
)

VALIDATE_RATINGS_SQL = (
    f"SELECT answer_id, ({answer_reason_sql('answer')}) IS NULL AS valid, {answer_value_sql('answer')} AS rating, "
    f"{answer_reason_sql('answer')} AS reason FROM (SELECT answer_id, any_value(answer) AS answer FROM answers GROUP BY answer_id)"
)

INGEST_NEW_RATINGS_SQL = f"WITH {new_ratings_cte()} SELECT user_id, product_id, rating FROM new_ratings"

PRODUCT_RATING_COUNTS_SQL = (
    f"WITH {ratings_cte('id')} SELECT product_id, CAST(count(*) AS BIGINT) AS n_ratings FROM ratings GROUP BY product_id"
)

MOST_RATED_PRODUCTS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, product_id) AS INTEGER) AS rank, product_id, n_ratings "
    f"FROM ({PRODUCT_RATING_COUNTS_SQL}) ORDER BY n_ratings DESC, product_id LIMIT 100"
)

ATTACH_PRODUCT_NAMES_SQL = (
    f"WITH {catalog_cte()} SELECT t.rank, t.product_id, t.n_ratings, c.name "
    f"FROM ({MOST_RATED_PRODUCTS_SQL}) t JOIN catalog c USING (product_id)"
)

SAMPLE_POPULAR_PRODUCTS_SQL = (
    f"SELECT product_id, name, n_ratings FROM ({ATTACH_PRODUCT_NAMES_SQL}) "
    f"ORDER BY {pair_fraction_sql(42, 'product_id')}, product_id LIMIT 5"
)
