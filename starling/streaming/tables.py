"""Streaming sinks that keep a versioned table exactly once per micro-batch.

Structured Streaming replays a micro-batch with the same id after a failure.
Every sink here writes a batch as a version named by the stream and the batch
(see ``batch_version`` and ``starling.plans.tables``), and a replayed batch finds that version
committed and skips it, so nothing is lost or written twice across stops
and restarts.  Keyed tables kept current in place are split into hash
buckets, and a batch rewrites only the buckets it touches (``merge_batch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.plans import tables
from starling.session import empty_frame


def batch_version(spark: SparkSession, table: str, batch_id: int) -> str:
    """Version name of a micro-batch of the stream that is running: the stream's place, its id and the batch.

    Batch ids start again with every new checkpoint, so the stream's own id
    (which its checkpoint keeps) tells its batches from an earlier stream's.
    Streams are numbered as they first write to the table, so later streams'
    versions sort after those of earlier ones.
    """
    stream = (spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual").replace("-", "")
    places = {}
    for name in tables._children(spark, table):
        place, _, rest = name.partition(".")
        if place[1:].isdigit():
            places[rest.partition(".")[0]] = int(place[1:])
    place = places.get(stream, max(places.values(), default=-1) + 1)
    return f"s{place:06d}.{stream}.b{batch_id:012d}"


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append this micro-batch's rows as one batch of an append table."""
    tables.write_version(df, table, batch_version(df.sparkSession, table, batch_id))


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def _latest_buckets(spark: SparkSession, table: str, wanted: set[int] | None = None) -> dict[int, str]:
    """``bucket -> folder`` of each bucket's newest committed rows.

    Versions are scanned newest first and the scan stops once every wanted
    bucket has been found.
    """
    found: dict[int, str] = {}
    done = tables.committed_versions(spark, table)
    for version in sorted(done, reverse=True):
        fs, hpath = tables._fs(spark, f"{done[version]}/_bucket=*")
        for st in fs.globStatus(hpath) or []:
            b = int(str(st.getPath().getName()).split("=", 1)[1])
            if b not in found and (wanted is None or b in wanted):
                found[b] = f"{done[version]}/_bucket={b}"
        if wanted is not None and wanted <= set(found):
            break
    return found


def merge_batch(changes: DataFrame, table: str, keys: list[str], batch_id: int, combine, buckets: int = 16) -> None:
    """Fold a micro-batch into a keyed table, rewriting only the touched buckets.

    Rows belong to one of ``buckets`` hash buckets of the key.  For the
    buckets the batch's keys fall in, ``combine(current_rows, batch_rows)``
    gives their new rows, written in one job as this batch's version,
    partitioned by bucket (copy on write per bucket); untouched buckets stay
    where they are.  A replayed batch finds its version committed and skips.
    """
    spark = changes.sparkSession
    version = batch_version(spark, table, batch_id)
    if tables.is_committed(spark, table, version):
        return
    tagged = changes.withColumn("_bucket", _bucket(keys, buckets)).persist()
    # At most ``buckets`` small integers come back to the driver.
    touched = {r[0] for r in tagged.select("_bucket").distinct().collect()}
    if touched:
        folders = _latest_buckets(spark, table, touched)
        new = tagged.drop("_bucket")
        current = spark.read.parquet(*folders.values()) if folders else None
        merged = combine(current, new).withColumn("_bucket", _bucket(keys, buckets))
        tables.write_version(merged, table, version, partition_by=["_bucket"])
    tagged.unpersist()


def read_upserted(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The current rows of a bucketed table: each bucket's newest rows."""
    folders = list(_latest_buckets(spark, table).values())
    if not folders:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*folders)


def replace_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write this micro-batch's full result as the table's new version."""
    tables.write_version(df, table, batch_version(df.sparkSession, table, batch_id))
