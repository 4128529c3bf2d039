"""Find benchmark text in a corpus with a prefix-filtered set join.

A benchmark item is cut into windows of ten words.  A text can only hold a
window if it holds the window's rarest word, so only that word, the window's
prefix in the order of rarity, is joined.  Candidates whose window would reach
past the text's ends are dropped, and the rest are compared word by word.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.llm.tables import row_key, saved

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text_col: str = "text") -> Column:
    """Words of a text: runs of digits, letters (ASCII ones in lower case) and all other non-ASCII characters.

    Each UTF-8 byte is read as one Latin-1 character, which lets ``lower`` run
    on whole texts (``translate`` takes several times as long).  It changes some
    first bytes of non-ASCII characters too, but never makes two different
    characters equal, so words still match exactly where they are the same.
    """
    bytewise = F.decode(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"), "ISO-8859-1")
    return F.array_remove(F.split(F.lower(bytewise), _BREAK), "")


def _bit_positions(hashed: Column, bits: int) -> list[Column]:
    return [F.shiftright(hashed, shift).bitwiseAND(F.lit(bits - 1)) for shift in (0, 24)]


def word_filter(words: DataFrame, most_bits: int = 2**23) -> tuple[np.ndarray, int]:
    """A Bloom filter of the column ``word``: 16 bits or more for each word, up to ``most_bits`` (1 MB).

    Beyond that size the filter lets more other words pass; it never loses one.
    """
    bits = int(min(most_bits, max(2**12, 2 ** int(np.ceil(np.log2(16 * max(1, words.count())))))))
    positions = words.select(F.explode(F.array(*_bit_positions(F.xxhash64("word"), bits))).alias("at"))
    groups = positions.groupBy(F.shiftright("at", 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("held"))
    held = np.zeros(bits // 64, np.int64)
    for i, value in groups.collect():
        held[i] = value
    return held, bits


def may_hold(held: np.ndarray, bits: int, hashed: Column) -> Column:
    """Whether a word with this ``xxhash64`` may be in the filter."""

    def is_set(at: Column) -> Column:
        return F.getbit(F.get(F.lit(held), F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1

    first, second = _bit_positions(hashed, bits)
    return is_set(first) & is_set(second)


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``item_id`` and ``window`` (words joined by spaces), one row for each different window of an item."""
    items = benchmark.select("item_id", lower_words().alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return items.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.array_join(F.slice("words", F.col("at"), F.lit(length)), " ").alias("window")).distinct()


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """For each ``window`` its rarest word in ``docs`` with its place (``word``, ``at``) and the window's ``length``."""
    words = windows.select("window", F.posexplode(F.split("window", " ")).alias("at", "word"))
    held, bits = word_filter(words.select("word").distinct())
    counts = saved(docs.select(F.explode(lower_words()).alias("word")).select("word", F.xxhash64("word").alias("hash")).where(may_hold(held, bits, F.col("hash"))).groupBy("word").count(), "counts")
    # A window with a word that no text holds can't occur; the inner join on its rarest word finds nothing.
    ranked = words.join(counts, "word", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest"), F.count("*").cast("int").alias("length"))
    return ranked.where("rarest.count > 0").select("window", "length", "rarest.word", "rarest.at")


def window_occurrences(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every place where a text holds a window (``key``, ``start``, ``length``, ``window``), and the windows of the items."""
    items = saved(benchmark_windows(benchmark, length), "items")
    prefixes = saved(rarest_words(items.select("window").distinct(), docs), "prefixes")
    held, bits = word_filter(prefixes.select("word").distinct())
    words = docs.select(row_key().alias("key"), lower_words().alias("words"))
    near = F.greatest(F.lit(0), F.col("pos") - (length - 1))
    candidates = (
        words.select("key", "words", F.posexplode("words").alias("pos", "word"))
        .select("*", F.xxhash64("word").alias("hash"))
        .where(may_hold(held, bits, F.col("hash")))
        .select("key", "pos", "word", F.size("words").alias("n_words"), near.alias("near"), F.slice("words", near + 1, F.lit(2 * length - 1)).alias("around"))
    )
    start = F.col("pos") - F.col("at")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    same = F.array_join(F.slice("around", F.greatest(F.lit(1), start - F.col("near") + 1), F.col("length")), " ") == F.col("window")
    found = saved(candidates, "candidates").join(prefixes, "word").where(inside & same)
    return saved(found.select("key", start.alias("start"), "length", "window"), "occurrences"), items


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Report, for every document, how much benchmark text it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  An item of fewer than ``length`` words is one window of all its
    words; an item without words occurs nowhere.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any window that occurs), ``n_items`` and ``items``
    (ids of the items with such windows, as sorted strings; a null id is "").
    A null text has no words; rows that repeat get equal results.
    """
    found, items = window_occurrences(docs, benchmark, length)
    spans = found.groupBy("key", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("start"), F.least(F.col("end"), F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("key", "window").distinct().join(items, "window").groupBy("key").agg(F.array_sort(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("items"))
    reports = saved(hits.join(named, "key"), "contaminated")
    everything = docs.select(row_key().alias("key"), F.size(lower_words()).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return everything.join(reports, "key", "left").select(
        F.col("key.id").alias("doc_id"), "key.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), items.alias("items"),
    )
