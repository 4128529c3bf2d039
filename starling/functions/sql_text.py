"""The column functions written as DuckDB SQL text, for stating results in SQL.

Each builder returns a SQL expression over ``expr`` that computes the same
value as its Spark counterpart in this package; the DuckDB queries beside
each operator use them to state results independently of Spark.
"""

from __future__ import annotations

# Java's String.trim() set, U+0000..U+0020, as an RE2 character class.
_EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def java_hash_sql(expr: str) -> str:
    """Java ``String.hashCode`` of ``expr`` over its UTF-16 code units."""
    units = (
        f"flatten(list_transform(list_filter(string_split({expr}, ''), lambda ch: ch <> ''), lambda ch: "
        "CASE WHEN unicode(ch) > 65535 THEN [55296 + ((unicode(ch) - 65536) >> 10), "
        "56320 + ((unicode(ch) - 65536) & 1023)] ELSE [unicode(ch)] END))"
    )
    folded = f"list_reduce(list_concat([0::BIGINT], {units}), lambda h, u: (h * 31 + u) % 4294967296)"
    return f"CAST(((({folded}) + 2147483648) % 4294967296) - 2147483648 AS INTEGER)"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE}, '', 'g')"


def split_categories_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN regexp_full_match({expr}, ',+') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({expr}, ',+$', ''), ',') END"
    )


def rating_reason_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"CASE WHEN {expr} IS NULL THEN 'missing' "
        f"WHEN regexp_full_match({t}, '[+-]?(NaN|Infinity)') THEN 'not finite' "
        f"WHEN NOT regexp_full_match({t}, {_DECIMAL}) THEN 'not a number' "
        f"WHEN TRY_CAST({t} AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST({t} AS DOUBLE)) THEN 'not finite' END"
    )


def rating_value_sql(expr: str) -> str:
    return f"CASE WHEN ({rating_reason_sql(expr)}) IS NULL THEN TRY_CAST({trim_sql(expr)} AS DOUBLE) END"


def answer_reason_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        f"CASE WHEN {expr} IS NULL THEN 'missing' "
        f"WHEN NOT regexp_full_match({t}, '[+-]?[0-9]+') THEN 'not an integer' "
        f"WHEN NOT regexp_full_match({t}, '[+]?0*[1-5]') THEN 'out of range' END"
    )


def answer_value_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"CASE WHEN ({answer_reason_sql(expr)}) IS NULL THEN CAST(regexp_extract({t}, '[1-5]$') AS INTEGER) END"


def pair_fraction_sql(seed: int, *exprs: str) -> str:
    """First 32 bits of ``md5('seed:c1:...')`` over 2^32, as ``pair_fraction``."""
    text = " || ':' || ".join([f"'{seed}'"] + [f"CAST({e} AS VARCHAR)" for e in exprs])
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0)"


def ratings_cte(user_col: str = "id") -> str:
    """``ratings`` as load_ratings computes it, for the DuckDB queries."""
    return (
        f"ratings AS (SELECT {java_hash_sql(user_col)} AS user_id, {java_hash_sql('asins')} AS product_id, "
        f"{rating_value_sql('review_rating')} AS rating FROM reviews "
        f"WHERE {user_col} IS NOT NULL AND asins IS NOT NULL AND ({rating_reason_sql('review_rating')}) IS NULL)"
    )


def catalog_cte() -> str:
    """``descriptions`` (distinct_products) and ``catalog`` (load_products)."""
    return (
        "descriptions AS (SELECT DISTINCT "
        f"{java_hash_sql('asins')} AS product_id, name, {split_categories_sql('primary_categories')} AS categories "
        "FROM reviews WHERE asins IS NOT NULL AND name IS NOT NULL AND primary_categories IS NOT NULL), "
        "catalog AS (SELECT product_id, arg_min(name, (name, categories)) AS name, "
        "arg_min(categories, (name, categories)) AS categories FROM descriptions GROUP BY product_id)"
    )


def new_ratings_cte() -> str:
    """``new_ratings`` as ingest_new_ratings computes it."""
    return (
        "shown AS (SELECT DISTINCT id, asins FROM prompts), "
        "valid_answers AS (SELECT a.id, a.asins, a.answered_at, a.answer_id, "
        f"{answer_value_sql('a.answer')} AS value FROM answers a "
        "JOIN shown s ON a.id = s.id AND a.asins = s.asins "
        f"WHERE ({answer_reason_sql('a.answer')}) IS NULL), "
        "new_ratings AS (SELECT "
        f"{java_hash_sql('id')} AS user_id, {java_hash_sql('asins')} AS product_id, "
        "CAST(arg_min(value, (answered_at, answer_id)) AS DOUBLE) AS rating FROM valid_answers GROUP BY id, asins)"
    )
