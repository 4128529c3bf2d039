"""Column functions on small made-up rows, odd ones included."""

from pyspark.sql import functions as F

from starling.functions import answer_check, java_string_hash, rating_check, split_categories


def test_java_string_hash_matches_java(spark):
    texts = ["", "Aa", "BB", "polygenelubricants", "a\U0001F600", None, "u1", "A4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(java_string_hash("t")).collect()]
    assert got == [0, 2112, 2112, -2147483648, 1866116, None, 3676, 2067]


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_java_string_hash_long_and_unicode_texts(spark):
    texts = ["AV57R2zB3rUCxshf7EqX", "B0337V2LYL,B0BZ9HHQMO", "Ünïcødé ＴＥＸＴ", "x" * 500, " padded "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(java_string_hash("t")).collect()]
    assert got == [_java_hash(t) for t in texts]


def test_split_categories_java_rules(spark):
    cases = {
        "a, b,,c,,": ["a", " b", "", "c"],
        ",,": [],
        ",a": ["", "a"],
        "a": ["a"],
        "": [""],
        "Electronics,Media": ["Electronics", "Media"],
        ",\n": ["", "\n"],
        "a,\n": ["a", "\n"],
        "5\n,": ["5\n"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r[0]: r[1] for r in df.select("t", split_categories("t")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_rating_check_reasons(spark):
    cases = [
        ("5", 5.0, None), ("4.0", 4.0, None), (" 5", 5.0, None), ("5\n", 5.0, None), ("3.5", 3.5, None),
        ("0", 0.0, None), ("-1", -1.0, None), ("10", 10.0, None), ("1e1", 10.0, None),
        ("4,5", None, "not a number"), ("five", None, "not a number"), ("", None, "not a number"),
        ("２", None, "not a number"), ("NaN", None, "not finite"), ("Infinity", None, "not finite"),
        ("1e999", None, "not finite"), (None, None, "missing"), ("5\n\n", 5.0, None), ("5\nx", None, "not a number"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [(r.rating, r.reason) for r in df.select(rating_check("t").alias("c")).select("c.*").collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_answer_check(spark):
    cases = [
        ("4", 4, None), (" 4", 4, None), ("5\n", 5, None), ("+5", 5, None), ("04", 4, None), ("1", 1, None),
        ("4.5", None, "not an integer"), ("x", None, "not an integer"), ("five", None, "not an integer"),
        ("3 stars", None, "not an integer"), ("5!", None, "not an integer"), ("", None, "not an integer"),
        (" ", None, "not an integer"), ("٤", None, "not an integer"),
        ("0", None, "out of range"), ("6", None, "out of range"), ("10", None, "out of range"),
        ("-3", None, "out of range"), ("-0", None, "out of range"), ("0000000000000000000000009", None, "out of range"),
        (None, None, "missing"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [(r.rating, r.reason) for r in df.select(answer_check("t").alias("c")).select("c.*").collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_hash_is_deterministic_for_aggregates(spark):
    df = spark.createDataFrame([("Aa",), ("BB",), ("Aa",)], "t string")
    counts = df.groupBy(java_string_hash("t").alias("k")).agg(F.count("*").alias("n")).collect()
    assert [(r.k, r.n) for r in counts] == [(2112, 3)]
