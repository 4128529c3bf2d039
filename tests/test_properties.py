"""Column functions against plain-Python statements of the same rules, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.functions import answer_check, java_string_hash, rating_check, split_categories

# Generated texts mix ASCII, commas, digits, signs, control characters,
# accented letters, full-width digits and characters outside the BMP.
ALPHABET = st.sampled_from(
    list("ab ,,.+-0123456789eE\n\r\t\x00Éé٤２") + ["\u0085", "\u2028", "\U0001F600", "\U00010348"]
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def java_split(s: str) -> list[str]:
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return [] if s and not parts else (parts if s else [""])


def java_trim(s: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def parse_rating(s):
    if s is None:
        return None, "missing"
    t = java_trim(s)
    if re.fullmatch(r"[+-]?(NaN|Infinity)", t):
        return None, "not finite"
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None, "not a number"
    v = float(t)
    if v in (float("inf"), float("-inf")):
        return None, "not finite"
    return v, None


def parse_answer(s):
    if s is None:
        return None, "missing"
    t = java_trim(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None, "not an integer"
    v = int(t)
    return (v, None) if 1 <= v <= 5 else (None, "out of range")


def _run(spark, texts, column):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(column("t")).collect()]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_hash_split_and_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        java_string_hash("t").alias("h"),
        split_categories("t").alias("c"),
        rating_check("t").alias("r"),
        answer_check("t").alias("a"),
    ).collect()
    for text, row in zip(texts, rows):
        assert row.h == java_hash(text), text
        assert row.c == java_split(text), text
        assert (row.r.rating, row.r.reason) == parse_rating(text), text
        assert (row.a.rating, row.a.reason) == parse_answer(text), text


@settings(max_examples=30, deadline=None)
@given(texts=TEXTS)
def test_duckdb_statements_match_python(texts):
    import duckdb

    from starling.functions.sql_text import (
        answer_reason_sql,
        java_hash_sql,
        rating_reason_sql,
        split_categories_sql,
    )

    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
    rows = con.sql(
        f"SELECT i, {java_hash_sql('s')}, {split_categories_sql('s')}, {rating_reason_sql('s')}, "
        f"{answer_reason_sql('s')} FROM t ORDER BY i"
    ).fetchall()
    for (i, h, cats, rating_reason, answer_reason), text in zip(rows, texts):
        assert h == java_hash(text), text
        assert cats == java_split(text), text
        assert rating_reason == parse_rating(text)[1], text
        assert answer_reason == parse_answer(text)[1], text
