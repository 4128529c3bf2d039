"""DuckDB SQL stating the results of the rating-table queries."""

from starling.functions.sql_text import new_ratings_cte, pair_fraction_sql, ratings_cte

_R = ratings_cte("id")

DISTINCT_RATINGS_SQL = f"WITH {_R} SELECT DISTINCT user_id, product_id, rating FROM ratings"

USER_MEAN_RATING_SQL = (
    f"WITH {_R} SELECT user_id, CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS mean_rating "
    "FROM ratings GROUP BY user_id"
)

USER_RATING_HISTORY_SQL = (
    f"WITH {_R} SELECT user_id, avg(rating) AS mean_rating, "
    "list({'product_id': product_id, 'rating': rating} ORDER BY product_id, rating) AS history "
    "FROM ratings GROUP BY user_id"
)

NORMALIZE_RATINGS_SQL = (
    f"WITH {_R}, m AS (SELECT user_id, avg(rating) AS mean FROM ratings GROUP BY user_id) "
    "SELECT r.user_id, r.product_id, r.rating, CASE WHEN m.mean = 0 THEN NULL ELSE r.rating / m.mean END AS normalized "
    "FROM ratings r JOIN m USING (user_id)"
)

LIKED_RATINGS_SQL = (
    f"WITH {_R}, m AS (SELECT user_id, least(avg(rating), max(rating)) AS t FROM ratings GROUP BY user_id) "
    "SELECT r.user_id, r.product_id, r.rating FROM ratings r JOIN m USING (user_id) WHERE r.rating >= m.t"
)

_ALL = (
    f"WITH {_R}, {new_ratings_cte()}, "
    "all_ratings AS (SELECT user_id, product_id, rating FROM ratings UNION ALL "
    "SELECT user_id, product_id, rating FROM new_ratings)"
)

APPEND_RATINGS_SQL = f"{_ALL} SELECT user_id, product_id, rating FROM all_ratings"

NORMALIZED_WITH_NEW_USERS_SQL = (
    f"{_ALL}, m AS (SELECT user_id, avg(rating) AS mean FROM all_ratings GROUP BY user_id) "
    "SELECT r.user_id, r.product_id, r.rating, CASE WHEN m.mean = 0 THEN NULL ELSE r.rating / m.mean END AS normalized "
    "FROM all_ratings r JOIN m USING (user_id)"
)

TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, CASE WHEN {pair_fraction_sql(42, 'user_id', 'product_id')} < 0.8 THEN 'train' ELSE 'test' END AS side "
    f"FROM ({NORMALIZED_WITH_NEW_USERS_SQL}) WHERE normalized IS NOT NULL"
)
