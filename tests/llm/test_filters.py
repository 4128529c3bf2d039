"""Quality rules, URL lists, personal data and the two classifiers."""

import datetime
import re

from pyspark.sql import functions as F

from starling.llm.pii import personal_data, redacted, regular_spans
from starling.llm.quality_model import learn_quality, quality_scores
from starling.llm.quality_rules import quality_verdicts, text_measures
from starling.llm.toxicity import learn_tagger, toxic_spans
from starling.llm.url_filters import judge_captures

from .conftest import prose


def test_measures_equal_plain_counts(docs_of, odd_docs):
    run = prose(30, 12)
    texts = [f"{run}\nA B#\n \n{run} {run}\nA B#", "x " * 40, "a|b <c> d", *[r.text for r in odd_docs.collect()]]
    for r in text_measures(docs_of(texts)).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(w[j : j + 8]) for j in range(len(w) - 7)]
        seen = {x: runs.count(x) for x in set(runs)} if len(runs) < 1000 else {x: 1 for x in runs}
        repeated = {k for j, x in enumerate(runs) if seen[x] > 1 for k in range(j, j + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_limits_adapt_to_the_source(spark):
    # Made-up texts: one source writes tables full of bars, another prose with a single outlier.
    rows = [(i, " | ".join(prose(i, 40).split()), "en", "tables") for i in range(60)]
    rows += [(100 + i, prose(i, 40), "en", "prose") for i in range(60)] + [(200, " | ".join(prose(9, 40).split()), "en", "prose")]
    dropped = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept")
    assert [r.doc_id for r in dropped.collect()] == [200]


def test_documents_of_rare_languages_are_judged_too(spark):
    # Made-up texts: a language of ten documents, one of them full of bars; then that language alone.
    rows = [(i, prose(i, 40), "en", "prose") for i in range(60)] + [(100 + i, prose(100 + i, 40), "is", "prose") for i in range(9)]
    docs = spark.createDataFrame(rows + [(200, " | ".join(prose(9, 40).split()), "is", "prose")], "doc_id long, text string, lang string, source string")
    for some in (docs, docs.where("lang = 'is'")):
        assert [r.doc_id for r in quality_verdicts(some).where("not kept").collect()] == [200]
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(n)
    entries = [("Bad.com", True, day(10)), ("bad.com", True, day(20)), ("bad.com", False, day(90)), ("a.bad.com", True, day(30)), (None, True, day(1)), ("tie.org", True, day(5)), ("tie.org", False, day(5))]
    urls = [("http://a.bad.com/x", 9), ("http://A.bad.com:80/x", 10), ("https://a.bad.com", 30), ("http://b.bad.com", 90), ("http://a.bad.com", 400), ("http://notbad.com", 15), ("http://tie.org", 6), (None, 15), ("no url", 15), ("http://bad.com", None)]
    captures = spark.createDataFrame([(i, u, None if d is None else day(d)) for i, (u, d) in enumerate(urls)], "page_id long, url string, fetched date")
    found = judge_captures(captures, spark.createDataFrame(entries, "domain string, listed boolean, day date")).collect()
    assert {r.page_id: r.blocked_by for r in found} == dict(enumerate([None, "bad.com", "a.bad.com", None, "a.bad.com", None, None, None, None, None]))


def test_regular_personal_data():
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "é a.b@c-d.example.org, 10.0.0.255 and 10.0.0.256, 4111 1111 1111 1111 4111-1111, +1 (555) 010-9999."
    assert [(k, text[s:e]) for k, s, e in regular_spans(text)] == [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert len(regular_spans("a" * 200_000 + "@" + "1" * 200_000)) == 0


def test_patterns_find_what_has_no_regular_form(docs_of, odd_docs):
    # Made-up phone numbers; the last one has too few digits for the regular form.
    texts = [f"{prose(i, 5)} call me +1 555 010 {1000 + i} {prose(i, 5)}" for i in range(30)] + ["please call me 555-0199 today", "version 3.14159 of it"]
    found = {r.key.id: r for r in personal_data(docs_of(texts)).collect()}
    assert [(s.kind, texts[30][s.start : s.end]) for s in found[30].learnt] == [("phone", "555-0199")]
    assert not found[31].learnt and not found[31].regular
    clean = {r.doc_id: r.text for r in redacted(docs_of(texts)).collect()}
    assert clean[30] == "please call me [phone] today" and clean[31] == texts[31]
    assert sorted(map(str, redacted(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))


def test_classifiers_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    scored = quality_scores(toxic_spans(docs, learn_tagger(docs, labels)), learn_quality(docs, labels)).join(known, "doc_id").toPandas()
    assert ((scored.quality_score >= 0.3) == scored.quality).mean() > 0.9
    toxic = scored.toxic_score >= 0.5
    assert toxic[scored.toxic == 1].mean() > 0.6 and toxic[scored.toxic == 0].mean() < 0.05


def test_classifiers_take_odd_rows_and_no_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_scores(toxic_spans(odd_docs, learn_tagger(odd_docs, none)), learn_quality(odd_docs, none)).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.toxic_score == 0 and 0 <= r.quality_score <= 1 for r in rows)
