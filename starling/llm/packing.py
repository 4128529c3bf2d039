"""Pack documents into padded training batches with as little padding as possible.

Sequences of similar length share a length bucket and are padded to the
bucket's upper bound.  The bounds are optimal for the corpus: a dynamic
program over the histogram of all lengths finds those with the least padding.
Inside a bucket, batches hold as many sequences as fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import number_rows


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that minimise padding.

    ``counts[n]`` is the number of sequences of length ``n``; the last bound is
    the largest length that occurs.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(np.int64)
    # Padded size of one bucket over lengths i..j-1 is (rows[j] - rows[i]) * lengths[j - 1]; the
    # tokens themselves are the same for every choice, so the least padded size has the least padding.
    best = np.concatenate([[0], rows[1:] * lengths])
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        nxt, cut = best.copy(), np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            cost = best[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            cut[j] = np.argmin(cost)
            nxt[j] = cost[cut[j]]
        best = nxt
        cuts.append(cut)
    bounds, j = [], len(lengths)
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
        if j == 0:
            break
    else:
        bounds.append(int(lengths[j - 1]))
    return sorted(bounds)


def byte_tokens(text_col: str = "text") -> Column:
    """Tokens of a text for a byte-level vocabulary: its UTF-8 bytes and one end mark. Null counts as empty."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1


def pack(
    docs: DataFrame,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    max_tokens: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Assign every document to padded batches.

    ``tokens`` is the token count of a document (default: ``byte_tokens``).
    Documents longer than ``max_tokens`` are cut into consecutive pieces, so
    every token is kept; documents without tokens yield no piece only where
    the given count is 0 or null.  Rows that repeat are packed each time.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` and
    ``n_tokens`` within the document, ``bucket``, ``padded_to`` (the length of
    every row of the batch), ``batch`` (from 0 in each bucket) and ``slot``.
    """
    length = F.coalesce(byte_tokens() if tokens is None else tokens, F.lit(0)).cast("long")
    pieces = (
        docs.select(F.col(id_col).alias("id"), length.alias("length"))
        .where("length > 0")
        .select("id", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / max_tokens))).alias("piece"))
        .select("id", "piece", (F.col("piece") * max_tokens).alias("start"), F.least(F.lit(max_tokens), F.col("length") - F.col("piece") * max_tokens).cast("int").alias("n_tokens"))
    )
    # At most max_tokens rows, however large the corpus is.
    counts = np.zeros(max_tokens + 1, np.int64)
    for n, rows in pieces.groupBy("n_tokens").count().collect():
        counts[n] = rows
    bounds = best_bounds(counts, buckets) or [max_tokens]
    upto = np.cumsum(counts)
    bucket_of = F.array(*[F.lit(int(b)) for b in np.searchsorted(bounds, np.arange(1, max_tokens + 1))])
    before = F.array(*[F.lit(int(upto[b])) for b in [0, *bounds[:-1]]])
    padded_to = F.array(*[F.lit(b) for b in bounds])
    numbered = number_rows(
        # In hashed order, so that a batch mixes documents from all over the corpus.
        pieces.withColumn("bucket", F.element_at(bucket_of, F.col("n_tokens"))).withColumn("mixed", F.xxhash64("id", "piece")),
        "bucket", "mixed", "id", "piece",
    )
    at = F.col("row_number") - F.element_at(before, F.col("bucket") + 1)
    rows_each = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.element_at(padded_to, F.col("bucket") + 1)))
    return numbered.select(
        F.col("id").alias(id_col), "piece", "start", "n_tokens", "bucket",
        F.element_at(padded_to, F.col("bucket") + 1).alias("padded_to"),
        F.floor(at / rows_each).alias("batch"), (at % rows_each).cast("int").alias("slot"),
    )
