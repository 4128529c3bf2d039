"""Filter documents by quality measures with thresholds that adapt to each language and source.

Fixed cutoffs treat a source of tables or verse like prose.  Here, mergeable
quantile sketches describe each measure per language and source, and a
document is dropped when it lies far above what is usual there.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import saved

_SPACE = r"[\x20\x09-\x0D]+"
#: Measures with the least distance above the upper quartile that counts as unusual.
MEASURES = {"symbol_share": 0.05, "repeat_share": 0.2, "dup_line_share": 0.4, "upper_share": 0.2}


def text_measures(docs: DataFrame, window: int = 8) -> DataFrame:
    """Count words, symbols, repeated lines and repeated runs of words in every whole text.

    Returns ``doc_id``, ``lang``, ``source`` and the counts.  A null or blank
    text has no words, and all its counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0), lambda x: F.xxhash64(x))
    rows = rows.withColumn("lines", lines)
    starts = F.sequence(F.lit(1), F.size("words") - window + 1)
    rows = rows.withColumn("runs", F.when(F.size("words") >= window, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(window))))))
    # Runs in the order of their hashes stand beside their equals; their places, in order, tell which words they cover.
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    equal = lambda x, j, step: F.coalesce(F.get("placed", j + step)["h"] == x["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, j: equal(x, j, -1) | equal(x, j, 1))
    rows = rows.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(F.transform("places", lambda i, j: F.least(F.lit(window), F.coalesce(F.get("places", j + 1) - i, F.lit(window)))), F.lit(0), lambda a, x: a + x)
    joined = F.array_join("words", "")
    return rows.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_upper"),
    )


def adaptive_limits(measured: DataFrame, by: list[str], spread: float = 3.0, fewest: int = 50) -> DataFrame:
    """For each group, the highest usual value of every measure: the upper quartile and ``spread`` interquartile ranges.

    The quartiles come from KLL sketches, which tasks fill for their own rows
    and Spark merges.  Groups of fewer than ``fewest`` rows get no limits.
    An empty ``by`` makes all rows one group.
    """
    sketches = measured.groupBy(*by).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]).where(F.col("n") >= fewest)

    def limit(measure: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(F.lit(least), spread * (high - low))).alias(f"{measure}_limit")

    return sketches.select(*by, *[limit(m, least) for m, least in MEASURES.items()])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``base_failed`` marks texts of fewer than 20 words and those with more than
    30 % of their words in repeated runs.  The others are kept unless a measure
    lies beyond the limit of their language and source, of their language where
    the source is small, or of all documents where the language is small too.
    Null languages and sources are groups too.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    measured = saved(text_measures(docs), "measures").select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_upper", "word_chars").alias("upper_share"),
        F.coalesce("lang", F.lit("\x00")).alias("lang_group"), F.coalesce("source", F.lit("\x00")).alias("source_group"),
    )
    fine = saved(adaptive_limits(measured, ["lang_group", "source_group"]), "limits")
    wide = saved(adaptive_limits(measured, ["lang_group"]), "limits").select("lang_group", *[F.col(f"{m}_limit").alias(f"{m}_wide") for m in MEASURES])
    overall = saved(adaptive_limits(measured, [], fewest=1), "limits").select(*[F.col(f"{m}_limit").alias(f"{m}_overall") for m in MEASURES])
    judged = measured.join(fine, ["lang_group", "source_group"], "left").join(wide, "lang_group", "left").crossJoin(F.broadcast(overall))
    beyond = [F.col(m) > F.coalesce(f"{m}_limit", f"{m}_wide", f"{m}_overall") for m in MEASURES]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~F.greatest(*beyond)).alias("kept"), *MEASURES,
    )
