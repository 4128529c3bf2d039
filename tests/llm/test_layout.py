"""Packing and sharding: nothing is lost, bounds are optimal, shards are even."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from starling.llm.packing import best_bounds, pack
from starling.llm.sharding import hilbert_index, shard_by_curve, write_shards


def test_bounds_have_the_least_padding():
    rng = np.random.default_rng(0)
    for _ in range(60):
        counts = rng.integers(0, 5, 9) * rng.integers(0, 2, 9)
        counts[0], counts[-1] = 0, 1
        lengths, k = np.flatnonzero(counts).tolist(), int(rng.integers(1, 5))

        def padding(bounds):
            return sum(counts[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)

        choices = (c + (lengths[-1],) for r in range(k) for c in itertools.combinations(lengths[:-1], r))
        assert padding(best_bounds(counts, k)) == min(map(padding, choices))


def test_every_token_is_packed_once(odd_docs):
    rows = pack(odd_docs, max_tokens=512, buckets=3, batch_tokens=2048).toPandas()
    sizes = odd_docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).toPandas()
    assert rows.groupby("doc_id").n_tokens.sum().to_dict() == sizes.groupby("doc_id").n.sum().to_dict()
    assert (rows.n_tokens <= rows.padded_to).all()
    batches = rows.groupby(["bucket", "batch"])
    assert (batches.size() * batches.padded_to.first() <= 2048).all()
    assert not rows.duplicated(["bucket", "batch", "slot"]).any()
    assert pack(odd_docs.limit(0)).count() == 0


def test_the_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_sources_that_begin_alike_lie_apart(spark):
    rows = [(i, "same text", "en", f"crawl-2023-{i % 4}") for i in range(40)]
    shards = shard_by_curve(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=4).toPandas()
    assert (shards.groupby("shard").doc_id.agg(lambda ids: len(set(ids % 4))) == 1).all()


def test_shards_are_even_and_slots_have_no_gaps(odd_docs):
    rows = shard_by_curve(odd_docs, shards=4).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == odd_docs.count() and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in rows.groupby("shard").slot.apply(list))
    assert shard_by_curve(odd_docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_and_let_readers_skip_files(spark, tmp_path):
    rows = [(None if i % 50 == 0 else i // 2, f"text {i // 4}" if i % 9 else None, "en", f"s{i % 8}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    write_shards(docs.union(docs.limit(3)), str(tmp_path / "shards"), shards=8)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, written.drop("_shard").collect())) == sorted(map(str, docs.union(docs.limit(3)).collect()))
    assert written.select("_shard").distinct().count() == 8
    files = written.groupBy(F.input_file_name()).agg(F.min("source").alias("least"), F.max("source").alias("most"))
    assert files.where("'s0' between least and most").count() <= files.count() / 2
