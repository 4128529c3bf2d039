"""Count what conversations have in common from their start, as a trie of turns.

Every distinct sequence of first turns is a node.  Its digest is the exclusive
or of one hash for each turn, which depends on the turn's place, role and text:
a child's digest gives its parent's without looking at the parent.

Conversations are dealt over shards.  In each shard a minimal perfect hash
gives every digest a slot in flat arrays; counts are scattered into the slots
and summed up through an array of parent slots, deepest nodes first.  A node
that several shards hold gets the sum of their shares.  So no task holds more
than one shard, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling._shipping import ship_with_tasks
from starling.llm.tables import number_rows, saved
from starling.llm.words import mixed

ship_with_tasks(__name__)

#: Turns of one conversation whose hashes are combined in one task.
_RUN = 1000
_SHARE = "a long, b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


class SlotTable:
    """A minimal perfect hash: each of ``n`` different 128-bit digests (``a``, ``b``) has its own slot from 0 to ``n - 1``.

    Digests are hashed into a bit array; those that are alone in their place
    keep it, the others go on to a smaller array.  A slot is the number of
    places kept before.  The digest of each slot is stored, so one that was
    never put in is told from those that were.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        left, taken = np.arange(len(a)), 0
        while len(left):
            places = self._places(a[left], b[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(places, minlength=2 * len(left) + 1) == 1
            self.levels.append((np.where(alone, np.cumsum(alone) - 1 + taken, -1), len(alone)))
            taken += int(alone.sum())
            left = left[~alone[places]]
        self.a, self.b = np.zeros(len(a), a.dtype), np.zeros(len(a), a.dtype)
        slots = self._slots(a, b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a.view(np.uint64) + mixed(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(a), -1), np.arange(len(a))
        for level, (kept, size) in enumerate(self.levels):
            slots[left] = kept[self._places(a[left], b[left], level, size)]
            left = left[slots[left] < 0]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where the table lacks it."""
        slots = self._slots(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1) if len(self.a) else slots


def sum_upwards(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One shard's share in every node's totals over its subtree.

    ``nodes`` holds each node's digest (``a``, ``b``), its parent's (``pa``,
    ``pb``), ``depth``, ``conv_id``, ``n_convs`` and text ``length``, how many
    conversations end there (``n_ends``), and whether it counts in this shard
    (``own``; each node does in one shard alone).
    """
    table = SlotTable(nodes["a"], nodes["b"])
    slot = table.find(nodes["a"], nodes["b"])
    flat = {name: np.empty_like(values) for name, values in nodes.items()}
    for name, values in nodes.items():
        flat[name][slot] = values
    parent = np.where(flat["depth"] > 0, table.find(flat["pa"], flat["pb"]), -1)
    own = flat["own"]
    leaves = (own & (flat["n_ends"] == flat["n_convs"])).astype(np.int64)
    saved_tokens = np.where(own, (flat["n_convs"] - 1) * flat["length"], 0)
    children = np.zeros(len(slot), np.int64)
    by_depth = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1):
        if len(level) and flat["depth"][level[0]] > 0:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved_tokens, parent[level], saved_tokens[level])
            np.add.at(children, parent[level], own[level])
    return {**{k: flat[k] for k in ("a", "b", "depth", "conv_id", "n_convs")}, "parent": parent, "n_children": children, "n_leaves": leaves, "saved": saved_tokens}


def _digested(turns: DataFrame) -> DataFrame:
    """Each turn with its place (``depth``, from 1), the digest ``a``, ``b`` of all turns up to it, and its parent's."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The texts are hashed before anything is shuffled.
    said = [F.xxhash64(F.lit(i), role, text).alias(f"said_{i}") for i in (0, 1)]
    rows = number_rows(turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.char_length(text).cast("long").alias("length"), *said), "conv_id", "turn", "said_0", "said_1")
    first = rows.groupBy("conv_id").agg(F.min("row_number").alias("first"), F.count("*").alias("turns"))
    depth = F.col("row_number") - F.col("first") + 1
    rows = rows.join(first, "conv_id").select("conv_id", "length", "turns", depth.alias("depth"), *(F.xxhash64(depth, F.col(f"said_{i}")).alias(k) for i, k in enumerate("xy")))
    # Runs of turns are combined first, so that one long conversation is spread over many tasks.
    rows = saved(rows.withColumn("run", F.floor((F.col("depth") - 1) / _RUN)), "turns")
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.where(F.col("turns") > _RUN).groupBy("conv_id", "run").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = earlier.select("conv_id", "run", F.bit_xor("x").over(before).alias("before_x"), F.bit_xor("y").over(before).alias("before_y"))
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far)).join(earlier, ["conv_id", "run"], "left")
    rows = rows.withColumn("a", F.col("a").bitwiseXOR(F.coalesce("before_x", F.lit(0)))).withColumn("b", F.col("b").bitwiseXOR(F.coalesce("before_y", F.lit(0))))
    return rows.select("conv_id", "depth", "turns", "length", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"))


def _listed_hashes(ends: DataFrame, piece: int = 100_000) -> DataFrame:
    """SHA-256 of the ids (``conv_id``) of each digest in ascending order, joined by commas: ``a``, ``b``, ``ends_sha256``.

    The ids are sorted and joined into pieces in many tasks; a digest's pieces
    are then hashed one after another, so a list of any length takes little memory.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (np.asarray(batch.column(i)) for i in range(3))
            new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else []
            starts = [s for first, upto in zip(new, [*new[1:], len(a)]) for s in range(first, upto, piece)]
            pieces = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if starts else []
            yield pa.record_batch({"a": pa.array(a[starts], pa.int64()), "b": pa.array(b[starts], pa.int64()), "first": pa.array(ids[starts], pa.int64()), "ids": pa.array(pieces, pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == now:
                    state.update(b",")
                else:
                    done += [(*now, state.hexdigest())] if now else []
                    now, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield hashed(done)
        if now:
            yield hashed([(*now, state.hexdigest())])

    def hashed(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array([r[0] for r in rows], pa.int64()), "b": pa.array([r[1] for r in rows], pa.int64()), "ends_sha256": pa.array([r[2] for r in rows], pa.string())})

    ordered = ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = ordered.mapInArrow(join_ids, "a long, b long, first long, ids string")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 500_000) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` holds ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; turns are taken in the order of ``turn``, null first, and those
    of equal number in an order that their content fixes.  Null roles and texts
    are empty; turns without ``conv_id`` belong to no conversation.
    ``conversations`` may name (``conv_id``) conversations without turns.

    Returns ``conv_id`` (the smallest of the conversations that begin so, which
    names the node together with ``depth``), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_tokens`` (characters that need not be processed again if every node
    from here on is processed once for all its conversations) and
    ``ends_sha256`` (a hash of the ids of those that have no further turn).

    ``shard_rows`` is about how many turns a task works on; a longer
    conversation is not divided there (its texts are not held).
    """
    rows = saved(_digested(turns), "digests")
    known = rows.where("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        # Both sides name most conversations; the one with turns counts.
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long"))).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    zero = F.lit(0).cast("long")
    tops = known.select("conv_id", zero.alias("depth"), "turns", *(zero.alias(c) for c in ("length", "a", "b", "pa", "pb")))
    paths = saved(rows.union(tops), "paths")
    shards = max(1, -(-paths.count() // shard_rows))

    one = paths.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int")).groupBy("a", "b", "shard").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("turns")).alias("n_ends"), *(F.first(c).alias(c) for c in ("depth", "length", "pa", "pb"))
    )
    nodes = one.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), *(F.first(c).alias(c) for c in ("depth", "length", "pa", "pb")),
        F.collect_set("shard").alias("shards"),
    )
    held = nodes.select("*", F.explode("shards").alias("shard")).withColumn("own", F.col("shard") == F.array_min("shards")).drop("shards")

    def share(shard: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            sums = sum_upwards({name: shard[name].to_numpy() for name in shard.column_names})
        parent = sums.pop("parent")
        above = pa.array(sums["conv_id"][parent], pa.int64(), mask=parent < 0)
        return pa.table({**{k: pa.array(v) for k, v in sums.items()}, "parent_conv_id": above}).select([field.split()[0] for field in _SHARE.split(", ")])

    shares = held.groupBy("shard").applyInArrow(share, _SHARE)
    totals = shares.groupBy("a", "b").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves")), F.sum("saved").alias("saved_tokens")
    )
    listed = _listed_hashes(paths.where("depth = turns"))
    return totals.join(listed, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
