"""Judge web captures by the blocklist that was in force when they were fetched.

A blocklist changes over time.  Its dated entries become validity intervals,
and each capture is compared with the entries active on the day of its fetch,
so a page isn't judged by a listing that came later or had been lifted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling.llm.tables import saved

_PERIOD_DAYS = 32


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _PERIOD_DAYS)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (``domain``, ``listed``: added or lifted, ``day``) into intervals ``since`` to ``until`` (exclusive; null: open).

    Of several entries for one domain and day, a lifting one wins.  Entries
    with a null in any of the three columns say nothing and are ignored.
    """
    days = entries.where("domain is not null and listed is not null and day is not null").groupBy(F.lower("domain").alias("domain"), "day").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("domain").orderBy("day")
    changes = days.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed <> was")
    return changes.withColumn("until", F.lead("day").over(history)).where("listed").select("domain", F.col("day").alias("since"), "until")


def url_domains(url: Column) -> Column:
    """The host of a URL and all domains above it: a.b.com, b.com, com. Null if the URL has no host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("."))
    parts = F.split(host, r"\.")
    return F.when(host != "", F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked_by`` to captures (``page_id``, ``url``, ``fetched``: a date): the narrowest listed domain of that day, or null.

    An as-of join: captures and intervals meet on domain and period of 32 days,
    where a domain has at most one active interval for a given day, so a
    domain with a long history or very many captures never multiplies rows.
    Captures without a date or host match nothing.  Repeated rows are judged alike.
    """
    last = captures.agg(F.max("fetched")).first()[0]
    intervals = listed_intervals(entries).where(F.col("since") <= F.lit(last))
    periods = F.sequence(_period(F.col("since")), _period(F.least(F.lit(last), F.coalesce("until", F.lit(last)))))
    intervals = saved(intervals.select("domain", "since", "until", F.explode(periods).alias("period")), "intervals")
    wanted = captures.select("page_id", "url", "fetched", F.explode(url_domains(F.col("url"))).alias("domain")).distinct().withColumn("period", _period(F.col("fetched")))
    active = (F.col("fetched") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    hits = wanted.join(intervals, ["domain", "period"]).where(active)
    hits = saved(hits.groupBy("page_id", "url", "fetched").agg(F.max_by("domain", F.length("domain")).alias("blocked_by")), "blocked")
    same = [captures[c].eqNullSafe(hits[c]) for c in ("page_id", "url", "fetched")]
    return captures.join(hits, same, "left").select(*[captures[c] for c in captures.columns], hits["blocked_by"])
