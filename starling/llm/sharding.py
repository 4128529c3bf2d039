"""Order a corpus along a Hilbert curve over its metadata and cut it into equal shards.

Documents close in language, source and length lie close on the curve, so a
shard (and every row group in it) covers a small box of the metadata space and
readers that filter on any of the columns skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks
from starling.llm.tables import number_rows, saved

ship_with_tasks(__name__)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (one column per dimension, ``bits`` bits each)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        # Undo the rotation and reflection that the curve applies inside each half-space.
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            upper = (x[d] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def with_rank(rows: DataFrame, col: str) -> DataFrame:
    """Replace the strings in ``col`` by ``<col>_rank``, their place among its distinct values from 1; null has 0."""
    ranks = saved(number_rows(rows.select(col).where(F.col(col).isNotNull()).distinct(), col, to="_rank"), "ranks")
    return rows.join(ranks, col, "left").withColumn(f"{col}_rank", F.coalesce("_rank", F.lit(0))).drop(col, "_rank")


def curve_positions(docs: DataFrame, dimensions: dict[str, Column], bits: int = 5) -> DataFrame:
    """Add ``curve``: each row's position on the Hilbert curve over ``dimensions`` (numbers, no nulls).

    Every dimension is cut into ``2 ** bits`` cells at its own quantiles, taken over all rows.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    rows = docs.select("*", *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())])
    shares = [i / 2**bits for i in range(1, 2**bits)]
    edges = [sorted(set(e or [])) for e in rows.agg(*[F.percentile_approx(n, shares, 10000) for n in names]).first()]

    @F.pandas_udf("long")
    def position(values: pd.DataFrame) -> pd.Series:
        cells = np.column_stack([np.searchsorted(e, values.iloc[:, i]) for i, e in enumerate(edges)])
        return pd.Series(hilbert_index(cells, bits))

    return rows.withColumn("curve", position(F.struct(*names))).drop(*names)


def shard_by_curve(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the corpus into ``shards`` runs of the curve whose row counts differ by one at most.

    Returns one row per document: the id, ``size`` (UTF-8 bytes of the text and
    8), ``text_crc32``, ``curve``, ``shard`` and ``slot`` (the row's place in its
    shard, from 0).  A null text counts as empty; null languages and sources
    come first on their axes; repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    meta = docs.select(
        F.col(id_col).alias("id"), "lang", "source",
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    meta = with_rank(with_rank(meta, "lang"), "source")
    placed = curve_positions(meta, {"lang": F.col("lang_rank"), "source": F.col("source_rank"), "size": F.col("size")})
    numbered = number_rows(placed, "curve", "lang_rank", "source_rank", "size", "text_crc32", "id")
    total = docs.count()
    return (
        numbered.withColumn("shard", F.expr(f"row_number * {shards} div {max(total, 1)}").cast("int"))
        # The first row number of a shard: its share of the total, rounded up.
        .withColumn("slot", F.expr(f"row_number - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write the documents as one folder per shard, rows in curve order.

    Ids may be null or repeat: every row is written once.  A large shard has
    several files, each a run of the curve, so no task has to hold a whole shard.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    placed = shard_by_curve(rows, shards, "_row").select("_row", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    ordered = rows.join(placed, "_row").repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
    ordered.drop("_row", "_slot").write.partitionBy("_shard").parquet(path)
