"""Versioned tables: committed writes are skipped on rerun, nothing is deleted."""

import tempfile

from starling.plans import tables


def test_write_is_skipped_once_committed(spark):
    root = tempfile.mkdtemp(prefix="starling-tables-")
    table = f"{root}/t"
    df = spark.range(5)
    first = tables.write_version(df, table, "v1")
    again = tables.write_version(spark.range(9), table, "v1")
    assert first == again
    assert tables.read_latest(spark, table).count() == 5
    tables.write_version(spark.range(7), table, "v2")
    assert tables.read_latest(spark, table).count() == 7
    assert tables.read_latest(spark, table, "v1").count() == 5


def test_uncommitted_attempts_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="starling-tables-")
    table = f"{root}/t"
    # A folder without a commit marker stands for an interrupted write.
    spark.range(3).write.parquet(f"{table}/v1-deadbeef")
    import os

    os.remove(f"{table}/v1-deadbeef/_SUCCESS")
    assert not tables.is_committed(spark, table, "v1")
    tables.write_version(spark.range(4), table, "v1")
    assert tables.read_latest(spark, table).count() == 4


def test_append_table_reads_every_batch(spark):
    root = tempfile.mkdtemp(prefix="starling-tables-")
    table = f"{root}/t"
    assert tables.read_all(spark, table, "id bigint").count() == 0
    tables.write_version(spark.range(2), table, "b1")
    tables.write_version(spark.range(3), table, "b2")
    assert tables.read_all(spark, table, "id bigint").count() == 5


def test_job_folders_live_under_the_configured_checkpoint_folder(spark):
    from starling.session import checkpoint_root, job_folder

    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    if configured:
        # The shared folder itself, not the per-application subfolder, so a
        # restarted application finds earlier runs.
        assert root == configured.rstrip("/")
    assert job_folder(spark, "runs", "x").startswith(root + "/starling/")
    assert spark.sparkContext.getCheckpointDir() is not None
