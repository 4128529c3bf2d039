"""DuckDB SQL stating the results of the neighbourhood queries.

Similarity is computed here the direct way, with a join on category; the
Spark operators use blocked matrix products instead.
"""

from starling.functions.sql_text import catalog_cte, new_ratings_cte, ratings_cte

_LIKED = (
    f"WITH {ratings_cte('id')}, {catalog_cte()}, "
    "m AS (SELECT user_id, least(avg(rating), max(rating)) AS t FROM ratings GROUP BY user_id), "
    "liked AS (SELECT r.* FROM ratings r JOIN m USING (user_id) WHERE r.rating >= m.t), "
    "liked_cats AS (SELECT l.user_id, l.product_id, c.categories FROM liked l JOIN catalog c USING (product_id))"
)

LIKED_PRODUCT_CATEGORIES_SQL = f"{_LIKED} SELECT user_id, product_id, categories FROM liked_cats"

USER_LIKED_CATEGORIES_SQL = (
    f"{_LIKED} SELECT user_id, list(categories ORDER BY categories) AS category_lists FROM liked_cats GROUP BY user_id"
)

EXPLODE_INTERESTS_SQL = f"{_LIKED} SELECT user_id, unnest(categories) AS category FROM liked_cats"

USER_INTEREST_VECTORS_SQL = (
    f"{_LIKED} SELECT user_id, category, CAST(count(*) AS BIGINT) AS n FROM "
    "(SELECT user_id, unnest(categories) AS category FROM liked_cats) GROUP BY user_id, category"
)

SIMILAR_PRODUCTS_SQL = (
    f"{_LIKED}, likes AS (SELECT DISTINCT user_id, product_id FROM liked), "
    "sizes AS (SELECT product_id, count(*) AS size FROM likes GROUP BY product_id), "
    "pairs AS (SELECT a.product_id, b.product_id AS similar_id, count(*) AS n_common FROM likes a JOIN likes b USING (user_id) "
    "WHERE a.product_id <> b.product_id GROUP BY ALL), "
    "scored AS (SELECT p.*, n_common / (a.size + b.size - n_common) AS similarity FROM pairs p "
    "JOIN sizes a USING (product_id) JOIN sizes b ON b.product_id = p.similar_id), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, n_common DESC, similar_id) AS rank FROM scored) "
    "SELECT r.product_id, CAST(rank AS INT) AS rank, similar_id, c.name, similarity, n_common "
    "FROM ranked r LEFT JOIN catalog c ON c.product_id = similar_id WHERE rank <= 10"
)

# Vectors over all ratings, new users included, and the new users as targets.
_ALL = (
    f"WITH {ratings_cte('id')}, {catalog_cte()}, {new_ratings_cte()}, "
    "all_ratings AS (SELECT user_id, product_id, rating FROM ratings UNION ALL "
    "SELECT user_id, product_id, rating FROM new_ratings), "
    "m AS (SELECT user_id, least(avg(rating), max(rating)) AS t FROM all_ratings GROUP BY user_id), "
    "liked AS (SELECT r.* FROM all_ratings r JOIN m USING (user_id) WHERE r.rating >= m.t), "
    "vec AS (SELECT user_id, category, CAST(count(*) AS BIGINT) AS n FROM "
    "(SELECT l.user_id, unnest(c.categories) AS category FROM liked l JOIN catalog c USING (product_id)) "
    "GROUP BY user_id, category), "
    "targets AS (SELECT DISTINCT user_id FROM new_ratings), "
    "tvec AS (SELECT * FROM vec WHERE user_id IN (SELECT user_id FROM targets)), "
    "mass_b AS (SELECT user_id, sum(sqrt(n)) AS mb, sum(n * n) AS sq FROM vec GROUP BY user_id), "
    "norm_a AS (SELECT user_id, sum(n * n) AS sq FROM tvec GROUP BY user_id), "
    "shared AS (SELECT a.user_id, b.user_id AS neighbor_id, sum(a.n * b.n) AS dot, sum(sqrt(a.n)) AS ma "
    "FROM tvec a JOIN vec b ON a.category = b.category GROUP BY a.user_id, b.user_id), "
    "sim AS (SELECT s.user_id, s.neighbor_id, CASE WHEN s.ma = 0 OR mb.mb = 0 THEN 0 "
    "ELSE s.dot / (sqrt(s.ma) * sqrt(mb.mb)) END AS similarity FROM shared s JOIN mass_b mb ON mb.user_id = s.neighbor_id), "
    "cos AS (SELECT s.user_id, s.neighbor_id, s.dot / sqrt(na.sq * nb.sq) AS similarity FROM shared s "
    "JOIN norm_a na ON na.user_id = s.user_id JOIN mass_b nb ON nb.user_id = s.neighbor_id), "
    "nearest AS (SELECT * FROM (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id "
    "ORDER BY round(similarity, 6) DESC, neighbor_id) AS INTEGER) AS rank, neighbor_id, similarity "
    "FROM sim WHERE similarity > 0) WHERE rank <= 10), "
    "scores AS (SELECT n.user_id, l.product_id, sum(n.similarity * l.rating) / sum(n.similarity) AS score, "
    "CAST(count(*) AS BIGINT) AS n_ratings FROM nearest n JOIN liked l ON l.user_id = n.neighbor_id "
    "WHERE l.product_id IN (SELECT product_id FROM catalog) GROUP BY n.user_id, l.product_id "
    "HAVING sum(n.similarity) <> 0)"
)

TARGET_USER_VECTORS_SQL = f"{_ALL} SELECT user_id, category, n FROM tvec"

USER_SIMILARITY_SQL = f"{_ALL} SELECT user_id, neighbor_id, similarity FROM sim WHERE similarity > 0"

USER_SIMILARITY_COSINE_SQL = f"{_ALL} SELECT user_id, neighbor_id, similarity FROM cos WHERE similarity > 0"

NEAREST_USERS_SQL = f"{_ALL} SELECT user_id, rank, neighbor_id, similarity FROM nearest"

NEIGHBOR_SCORES_SQL = f"{_ALL} SELECT user_id, product_id, score, n_ratings FROM scores"

NEIGHBOR_RECOMMEND_SQL = (
    f"{_ALL} SELECT s.user_id, s.rank, s.product_id, c.name, s.score FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY user_id ORDER BY round(score, 6) DESC, product_id) AS INTEGER) AS rank FROM scores) s "
    "JOIN catalog c USING (product_id) WHERE s.rank <= 10"
)

NEIGHBOR_RECOMMEND_UNSEEN_SQL = (
    f"{_ALL} SELECT s.user_id, s.rank, s.product_id, c.name, s.score FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY user_id ORDER BY round(score, 6) DESC, product_id) AS INTEGER) AS rank FROM scores x "
    "WHERE NOT EXISTS (SELECT 1 FROM all_ratings a WHERE a.user_id = x.user_id AND a.product_id = x.product_id)) s "
    "JOIN catalog c USING (product_id) WHERE s.rank <= 10"
)

ALL_USERS_NEAREST_SQL = (
    f"{_ALL}, shared_all AS (SELECT a.user_id, b.user_id AS neighbor_id, sum(a.n * b.n) AS dot, "
    "sum(sqrt(a.n)) AS ma FROM vec a JOIN vec b ON a.category = b.category GROUP BY a.user_id, b.user_id), "
    "sim_all AS (SELECT s.user_id, s.neighbor_id, s.dot / (sqrt(s.ma) * sqrt(mb.mb)) AS similarity "
    "FROM shared_all s JOIN mass_b mb ON mb.user_id = s.neighbor_id WHERE s.ma > 0 AND mb.mb > 0) "
    "SELECT * FROM (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 6) DESC, "
    "neighbor_id) AS INTEGER) AS rank, neighbor_id, similarity FROM sim_all WHERE similarity > 0) WHERE rank <= 10"
)
