"""Fitting models to samples of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling._shipping import ship_with_tasks
from starling.llm.words import counted_shingles, split_words, text_slices

ship_with_tasks(__name__)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, told by the id alone, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, label: str, positives: int, negatives: int, fit: Callable[[pa.Array, np.ndarray], object], text_bytes: int = 4_000_000
) -> object:
    """What ``fit(texts, labels)`` returns for up to ``positives`` and ``negatives`` documents, taken in hashed order of their ids.

    Held-out documents are left out.  The texts of either label come to at most
    ``text_bytes``, however long single ones are and however often an id
    repeats, because one task fits the model to all of them; the driver only
    gets the result.  Near-copies are represented once, so a phrase that one
    widely copied text holds doesn't pass for a common one.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = [known.where(f"label = {value}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value, most in ((1, positives), (0, negatives))]
    # Only the chosen ids, a bounded number, are sent to the tasks.
    found = docs.select("doc_id", "text", F.octet_length("text").alias("size")).where(F.col("size") <= text_bytes).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    place = F.xxhash64("doc_id", "text")
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = found.select("text", F.col("label").cast("double"), place.alias("place"), so_far.alias("so_far")).where(F.col("so_far") <= text_bytes)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("place").combine_chunks()
            texts, keep = table["text"].combine_chunks(), _one_of_each(table["text"].combine_chunks())
            yield pa.record_batch({"model": pa.array([pickle.dumps(fit(texts.take(pa.array(keep)), table["label"].to_numpy()[keep]))], pa.binary())})

    fitted = rows.select("text", "label", "place").repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(fitted[0][0]) if fitted else fit(pa.array([], pa.string()), np.zeros(0))


def _one_of_each(texts: pa.Array) -> np.ndarray:
    """The places of the texts that have words, without those whose least shingle an earlier one has too."""
    least, at, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    with np.errstate(over="ignore"):
        for part in text_slices(texts):
            shingles, _, first = counted_shingles(split_words(part))
            some = np.flatnonzero(np.diff(first))
            if len(some):
                least.append(np.minimum.reduceat(shingles, first[some]))
                at.append(some + done)
            done += len(part)
    return np.sort(np.concatenate(at)[np.unique(np.concatenate(least), return_index=True)[1]])
