"""Group near-copies of documents by weighted MinHash.

A document is the set of its five-word shingles, each weighted by how often
the document has it and by how rare it is in the corpus.  Improved consistent
weighted sampling draws samples from these sets such that two documents draw
the same sample with a probability equal to their weighted Jaccard similarity.
Documents that agree on a whole band of samples are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks
from starling.llm.components import connected_components
from starling.llm.decontamination import may_hold, word_filter
from starling.llm.tables import row_key, saved
from starling.llm.words import counted_shingles, each_slice, mixed, sliced, split_words

ship_with_tasks(__name__)

CELLS = 2**18
_DRAWS = 2**16
_PARTS = 32


def shingle_weights(docs: DataFrame, least: float = 0.8) -> np.ndarray:
    """Rarity weight of every shingle, by hash modulo ``CELLS``, from document counts over all rows of ``docs``.

    The weight falls with the logarithm of the share of documents that have
    the shingle, from 1 for a rare one to ``least`` for one in every document.
    A bound above zero keeps the copies within a very large group similar,
    though their common shingles are frequent.  Shingles share cells, which
    adds the same small count to all; the table's size doesn't depend on the
    corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rows = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in sliced(batch, "text"):
                with np.errstate(over="ignore"):
                    found, _, _ = counted_shingles(split_words(part.column("text")))
                cells += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield pa.record_batch({"cell": pa.array(np.append(used, -1), pa.int32()), "docs": pa.array(np.append(cells[used], rows))})

    counts = docs.select("text").mapInArrow(count, "cell int, docs long").groupBy("cell").agg(F.sum("docs").alias("docs")).toPandas()
    cells = np.ones(CELLS)
    total = max(2, int(counts.docs[counts.cell < 0].sum()))
    counts = counts[counts.cell >= 0]
    cells[counts.cell] = counts.docs
    rarity = np.log(np.maximum(total / cells, 1)) / np.log(total)
    return (least + (1 - least) * rarity / max(rarity.max(), 1e-9)).astype(np.float32)


def sampling_tables(seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random draws for the sampling: r from Gamma(2, 1), b from Uniform(0, 1), ln c for c from Gamma(2, 1)."""
    rng = np.random.default_rng(seed)
    return rng.gamma(2, 1, _DRAWS).astype(np.float32), rng.random(_DRAWS, np.float32), np.log(rng.gamma(2, 1, _DRAWS)).astype(np.float32)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """``samples`` consistent weighted samples of each (non-empty) set, one column per set.

    A sample is the least ``ln a`` over the set's elements.  That value is
    fixed by the element it comes from and its quantised weight, so it also
    serves as the sample's name.
    """
    r, b, ln_c = sampling_tables()
    log_weights = np.log(weights).astype(np.float32)
    out = np.empty((samples, len(first)), np.int32)
    for k in range(samples):
        drawn = hashes * np.uint64(0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 | 1)
        at = (drawn >> np.uint64(48)).astype(np.int32)
        rk, bk = r[at], b[at]
        ln_a = ln_c[(drawn >> np.uint64(32)).astype(np.int64) & (_DRAWS - 1)] - rk * (np.floor(log_weights / rk + bk) - bk + 1)
        out[k] = np.minimum.reduceat(ln_a, first).view(np.int32)
    return out


def signatures(docs: DataFrame, weights: np.ndarray, bands: int, rows: int) -> DataFrame:
    """``key``, ``content`` (equal for equal shingles and counts) and the ``buckets`` (band hashes) of each text with words."""
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(part: pa.RecordBatch) -> pa.RecordBatch:
        found, times, first = counted_shingles(split_words(part.column("text")))
        some = np.flatnonzero(np.diff(first))
        buckets, content = np.empty((len(some), bands), np.uint64), np.zeros(0, np.uint64)
        if len(some):
            weighted = table.value[found % np.uint64(CELLS)] * times
            found = mixed(found)
            content = np.add.reduceat(mixed(found + times.astype(np.uint64)), first[some])
            drawn = weighted_samples(found, weighted, first[some], bands * rows)
            for band in range(bands):
                h = np.full(len(some), band, np.uint64)
                for row in drawn[band * rows : (band + 1) * rows]:
                    h = mixed(h + row.view(np.uint32))
                buckets[:, band] = h
        ends = np.arange(len(some) + 1, dtype=np.int32) * bands
        return pa.record_batch({
            "key": part.column("key").take(pa.array(some)),
            "content": pa.array(content.view(np.int64)),
            "buckets": pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel().view(np.int64))),
        })

    texts = docs.select(row_key().alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(each_slice(sign, "text"), f"key {kind}, content long, buckets array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: contents) whose texts have a weighted Jaccard similarity of ``similarity`` or more."""
    table = pairs.sparkSession.sparkContext.broadcast(weights)

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        sides = [counted_shingles(split_words(part.column(c))) for c in ("text_a", "text_b")]
        keep = np.zeros(part.num_rows, bool)
        for i in range(part.num_rows):
            (ha, ta, fa), (hb, tb, fb) = sides
            a, b = slice(fa[i], fa[i + 1]), slice(fb[i], fb[i + 1])
            common, ia, ib = np.intersect1d(ha[a], hb[b], assume_unique=True, return_indices=True)
            mass = [float((table.value[h % np.uint64(CELLS)] * t).sum()) for h, t in ((ha[a], ta[a]), (hb[b], tb[b]), (common, np.minimum(ta[a][ia], tb[b][ib])))]
            keep[i] = mass[2] >= similarity * (mass[0] + mass[1] - mass[2]) - 1e-6
        return part.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(each_slice(compare, "text_a", "text_b"), "a long, b long")


def shared_weights(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """The weight of each of ``texts`` (``content``, ``text``) and how much of it lies on shingles that others have too.

    Returns ``content``, ``mass`` and ``shared``, split into ``_PARTS`` parts
    by shingle hash.  What two texts have in common is at most the lesser of
    their shared weights in every part, which bounds their similarity without
    comparing them (see ``may_be_similar``).
    """
    table = texts.sparkSession.sparkContext.broadcast(weights)

    def spread(part: pa.RecordBatch) -> pa.RecordBatch:
        found, times, first = counted_shingles(split_words(part.column("text")))
        of = np.repeat(np.arange(part.num_rows), np.diff(first))
        return pa.record_batch({
            "content": part.column("content").take(pa.array(of)),
            "shingle": pa.array(found.view(np.int64)),
            "weight": pa.array((table.value[found % np.uint64(CELLS)] * times).astype(np.float64)),
        })

    shingles = saved(texts.select("content", "text").mapInArrow(each_slice(spread, "text"), "content long, shingle long, weight double"), "shingles")
    counted = shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("content").alias("content"), F.min("weight").alias("weight"))
    in_parts = F.array(*(F.sum(F.when(F.col("shingle") % _PARTS == i, F.col("weight")).otherwise(0.0)) for i in range(_PARTS)))
    own = counted.where("texts = 1").groupBy("content").agg(in_parts.alias("own"))
    whole = shingles.groupBy("content").agg(F.sum("weight").alias("mass"), in_parts.alias("all"))
    shared = F.array(*(F.col("all")[i] - F.coalesce(F.col("own")[i], F.lit(0.0)) for i in range(_PARTS)))
    return whole.join(own, "content", "left").select("content", "mass", shared.alias("shared"))


def may_be_similar(similarity: float) -> Column:
    """Whether two texts (``mass``, ``shared``; ``other_mass``, ``other_shared``) can reach ``similarity``; never false for those that do."""
    common = sum((F.least(F.col("shared")[i], F.col("other_shared")[i]) for i in range(_PARTS)), F.lit(0.0))
    # The last factor leaves room for rounding.
    return common * (1 + similarity) >= similarity * (F.col("mass") + F.col("other_mass")) * (1 - 1e-5)


def may_be_in(keys: DataFrame, key_col: str = "key") -> Column:
    """Whether a row's ``key_col`` can be among ``keys`` (never false for one that is), so that a join needn't shuffle the texts of all others."""
    held, bits = word_filter(keys.select(F.xxhash64("key").alias("word")), most_bits=2**25)
    return may_hold(held, bits, F.xxhash64(F.xxhash64(key_col)))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 12, rows: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document the smallest id of its group of near-copies.

    Two documents are linked when the weighted Jaccard similarity of their
    five-word shingles reaches ``similarity``; groups are the connected
    components.  Candidates share one of ``bands`` bands of ``rows`` samples,
    which finds a pair right at a similarity of 0.8 with probability
    ``1 - (1 - 0.8 ** 4) ** 12``, 99.8 %, and closer pairs more often.

    Equal texts are compared once.  All texts of a bucket are first compared
    with its most typical one, which joins most copies of a large group at one
    comparison each.  Those still apart from the bucket's main component are
    then compared with all others that they can be similar to, so no candidate
    link between components is left out (see ``shared_weights``).

    Returns one row per row of ``docs``: ``id``, ``text_hash``, ``group_id`` and
    ``first_key``, the smallest id with its smallest text hash (see ``row_key``),
    which names one text of the group even where ids are null or repeat.
    Null and wordless texts form groups of their own rows alone (rows of one id).
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    weights = shingle_weights(docs)
    signed = saved(signatures(docs, weights, bands, rows), "signatures")
    contents = signed.groupBy("content").agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
    placed = saved(contents.select("content", "key", F.explode("buckets").alias("bucket")), "buckets")
    shared = saved(placed.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "shared")
    members = saved(placed.join(shared, "bucket"), "members")
    # A text that shares many samples with many others is close to the middle of its group.
    wanted = saved(members.groupBy("content").agg(F.min("key").alias("key"), F.sum("texts").alias("reach")), "wanted")
    texts = saved(docs.withColumn("key", row_key()).where(may_be_in(wanted)).join(wanted, "key").select("content", "text").dropDuplicates(["content"]), "texts")

    typical = members.join(wanted.select("content", "reach"), "content").groupBy("bucket").agg(F.max(F.struct("reach", "content")).alias("x"))
    typical = saved(typical.select("bucket", F.col("x.content").alias("other")), "typical")
    pairs = members.join(typical, "bucket").where("content <> other").select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b"))
    links = saved(similar_pairs(pairs.distinct(), texts, weights, similarity), "links")
    groups = connected_components(links)

    joined = members.select("bucket", "content").join(groups.withColumnRenamed("node", "content"), "content", "left")
    members = saved(joined.select("bucket", "content", F.coalesce("component", "content").alias("component")), "members")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    size = F.coalesce("size", F.lit(0))
    mixed_buckets = members.join(sizes, "component", "left").groupBy("bucket").agg(F.max_by("component", F.struct(size, "component")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    members = saved(members.join(saved(mixed_buckets.where("low < high").select("bucket", "main"), "mixed"), "bucket"), "members")
    shares = saved(shared_weights(texts.join(members.select("content").distinct(), "content"), weights), "shares")
    # A text with too many shingles of its own is similar to no other.
    linkable = F.aggregate("shared", F.lit(0.0), lambda total, x: total + x) >= similarity * F.col("mass") * (1 - 1e-5)
    members = saved(members.join(shares.where(linkable), "content"), "members")
    apart = saved(members.where("component <> main").select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("content", "component", "mass", "shared"))), "apart")
    pairs = members.join(apart, (members.bucket == apart.bucket) & (F.col("component") != F.col("other_component")) & may_be_similar(similarity))
    pairs = pairs.select(F.least("content", "other_content").alias("a"), F.greatest("content", "other_content").alias("b"))
    late = similar_pairs(pairs.distinct(), texts, weights, similarity)
    # Only whole components are still to be joined: each late link becomes one between its texts' components.
    for end in ("a", "b"):
        late = late.join(groups.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = connected_components(late)

    signed = signed.select("key", "content").join(groups.withColumnRenamed("node", "content"), "content", "left").select("key", F.coalesce("component", "content").alias("node"))
    grouped = saved(signed.join(merged, "node", "left").select("key", F.coalesce("component", "node").alias("component")), "grouped")
    least = saved(grouped.groupBy("component").agg(F.min("key.id").alias("group_id"), F.coalesce(F.min(F.when(F.col("key.id").isNotNull(), F.col("key"))), F.min("key")).alias("first_key")), "groups")
    grouped = grouped.join(least, "component").select("key", "group_id", "first_key").distinct()
    return docs.select(row_key().alias("key")).join(grouped, "key", "left").select("key.*", F.coalesce("group_id", "key.id").alias("group_id"), F.coalesce("first_key", "key").alias("first_key"))
