"""Learnt scores and patterns on small made-up corpora, and the pipeline from end to end."""

import tempfile

import pytest

import corpus_pipeline
from starling.llm import pii, quality_model, toxicity
from starling.llm.labels import held_out
from tests.llm.conftest import prose

LABELS = "doc_id long, toxic int, quality int"


def test_few_toxic_documents_are_enough(spark, docs_of):
    # "zounds" and "knave" stand for abuse here.
    texts = [prose(i) + (" zounds you knave " + prose(i + 500, 20) if i % 5 == 0 else "") for i in range(60)]
    docs = docs_of(texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), None) for i in range(60)], LABELS)
    rows = toxicity.toxic_spans(docs, toxicity.learn_tagger(docs, labels)).withColumn("held_out", held_out()).collect()
    assert all((r.toxic_score >= 0.5) == (r.doc_id % 5 == 0) for r in rows) and any(r.held_out for r in rows)
    spans = {r.text[s.start : s.end] for r in rows for s in r.toxic_spans}
    assert {"zounds", "knave"} <= spans | {"you"} and spans <= {"zounds", "knave", "you"}


def test_models_without_labels_or_documents_score_alike(spark, odd_docs):
    none = spark.createDataFrame([], LABELS)
    for docs in (odd_docs, odd_docs.limit(0)):
        scores = quality_model.quality_scores(docs, quality_model.learn_quality(docs, none)).select("quality_score").collect()
        assert len(scores) == docs.count() and {r[0] for r in scores} <= {0.5}
        assert toxicity.toxic_spans(docs, toxicity.learn_tagger(docs, none)).where("toxic_score > 0.01").count() == 0


def test_secrets_are_learnt_from_their_context(docs_of):
    # Made-up keys; the last one has no regular form, and the checksum has no context that seeds share.
    keys = [f"{i:02x}" * 20 for i in range(16, 24)]
    texts = [f'{prose(i, 5)} token = "{key}" {prose(i + 50, 5)}' for i, key in enumerate(keys)]
    texts += ['now token = "hunter2-Hunter2" end', "sum of files " + "0a" * 20, "0" * 5000 + ".0.0.1 and 1.2.3.4"]
    found = {r.key.id: ([tuple(s) for s in r.regular], [tuple(s) for s in r.learnt]) for r in pii.personal_data(docs_of(texts)).collect()}
    for i, text in enumerate(texts[:9]):
        start = text.index('"') + 1
        assert found[i] == ([], [("secret", start, text.index('"', start))])
    assert found[9] == ([], []) and found[10] == ([("ip", 0, 5006), ("ip", 5011, 5018)], [])


@pytest.fixture
def corpus(spark, docs_of):
    folder = tempfile.mkdtemp(prefix="starling-corpus-")
    leaked = prose(900, 30)
    texts = [prose(i) for i in range(40)] + [prose(3), prose(4) + " more"] + [prose(100 + i, 40) + " zounds knave" for i in range(12)] + [prose(7, 20) + " " + leaked, None, "mail me@example.org now"]
    docs = docs_of(texts).withColumnsRenamed({"key": "toxic_score", "word": "toxic_spans"})
    docs.union(docs.where("doc_id = 1")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(42 <= i < 54), None) for i in range(54)], LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_documents_alone(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    everything = sorted([*range(57), 1])
    assert kept[0] == [i for i in everything if not 42 <= i < 54]
    assert kept[1] == [i for i in range(57) if not 40 <= i < 54]
    assert kept[2] == kept[3] == [i for i in kept[1] if i != 54]
    assert docs.where("doc_id = 56").first().text == "mail [email] now"
    assert corpus_pipeline.run(spark, corpus).select("doc_id").distinct().count() >= len(kept[3]) - 1
