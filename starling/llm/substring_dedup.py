"""Find passages that repeat across documents, also where some of their words differ.

Documents that share any run of eight words are compared.  Their common runs
are joined to equal stretches; stretches in the same order in both texts are
chained, with a cost for the gaps between them; chains are then aligned word by
word and extended.

Each text that holds a run is compared with one other holder.  Where that gives
a short stretch only, such as a stock phrase, the holders are told apart by the
words around the stretch, and compared again with one that continues alike.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starling._shipping import ship_with_tasks
from starling.llm.tables import saved
from starling.llm.words import Words, each_slice, mixed, shingles, split_words

ship_with_tasks(__name__)

SEED_WORDS = 8
_GAP_COST = 0.25
_LONGEST_GAP = 40
_AROUND_WORDS = 20
_AROUND_HASHES = 4


def _sketch(part: pa.RecordBatch) -> pa.RecordBatch:
    """All words of each text as 16-bit hashes."""
    words = split_words(part.column("text"))
    small = (words.hashes & np.uint64(0xFFFF)).astype("<u2")
    return pa.record_batch({
        "text_hash": part.column("text_hash"),
        "words": pa.array([small[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary()),
    })


def _seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of eight words of each sketched text, and where those of each text begin."""
    texts = column.to_pylist()
    first = np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts], dtype=np.int64)])
    none = np.zeros(0, np.int64)
    return shingles(Words(mixed(np.frombuffer(b"".join(texts), "<u2").astype(np.uint64) + np.uint64(1)), first, none, none, none), SEED_WORDS)


def _dealt(buckets: int):
    """Deal the seeds of a slice of texts out to ``buckets`` by hash, each with the number of its text."""

    def deal(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _seeds(part.column("words"))
        text = np.repeat(np.asarray(part.column("number")), np.diff(first))
        spread = (hashes & np.uint64(0xFFFF)) << np.uint64(16) | (hashes >> np.uint64(16)) & np.uint64(0xFFFF)
        bucket = (spread * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        some, starts = np.unique(bucket[order], return_index=True)
        ends = np.append(starts, len(order))
        # The bucket stands for the lowest two bytes.  Text numbers go byte by byte, as most of their bytes are alike.
        runs, text = hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:], text[order].astype("<i8").view(np.uint8).reshape(-1, 8)
        return pa.record_batch({
            "bucket": pa.array(some, pa.int32()),
            "runs": pa.array([runs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            "texts": pa.array([text[a:b].T.tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
        })

    return deal


def _partners(bucket: pa.Table) -> pa.Table:
    """Pair each text that holds a seed of the bucket with the first text that holds it."""
    runs = np.zeros((sum(map(len, held := bucket.column("runs").to_pylist())) // 6, 8), np.uint8)
    runs[:, 2:] = np.frombuffer(b"".join(held), np.uint8).reshape(-1, 6)
    texts = np.concatenate([np.ascontiguousarray(np.frombuffer(t, np.uint8).reshape(8, -1).T).view("<i8").ravel() for t in bucket.column("texts").to_pylist()])
    runs = runs.view("<u8").ravel()
    order = np.argsort(runs)
    runs, texts = runs[order], texts[order]
    starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    least = np.repeat(np.minimum.reduceat(texts, starts), np.diff(np.append(starts, len(runs))))
    apart = texts != least
    return pa.table({"number": texts[apart], "other_number": least[apart]})


def common_stretches(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of common seeds of two texts: where they start in each, and how many seeds follow the first.

    Every place of a seed in one text has a match in the other: the first place
    matches the first, the second the second, and so on, beginning again where
    the other text has fewer.
    """
    orders = [np.argsort(t, kind="stable") for t in (x, y)]
    found = []
    for one, two, in_one, in_two in ((x, y, *orders), (y, x, *orders[::-1])):
        one, two = one[in_one], two[in_two]
        start = np.searchsorted(two, one)
        count = np.searchsorted(two, one, "right") - start
        here = np.flatnonzero(count)
        nth = here - np.searchsorted(one, one[here])
        found.append((in_one[here], in_two[start[here] + nth % count[here]]))
    a, b = np.concatenate([found[0][0], found[1][1]]), np.concatenate([found[0][1], found[1][0]])
    keys = np.unique((b - a + len(x)) << 32 | a)
    shift, a = (keys >> 32) - len(x), keys & (2**32 - 1)
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(a) != 1)])) if len(a) else a
    more = np.diff(np.append(starts, len(a))) - 1
    a, b = a[starts], (a + shift)[starts]
    order = np.lexsort((b, a))
    return a[order], b[order], more[order]


def best_chains(a: np.ndarray, b: np.ndarray, more: np.ndarray) -> list[list[int]]:
    """Chain the stretches of two texts (see ``common_stretches``) so that both places increase along each chain.

    A stretch adds its words and costs a quarter of the words skipped in either
    text since the one before.  A Fenwick tree over the places in the second
    text gives the best chain that a stretch can continue.  Returns the
    stretches of each chain, best chain first.
    """
    if len(a) == 1:
        return [[0]]
    last = np.unique(b + more)
    rank, upto = (np.searchsorted(last, b + more) + 1).tolist(), np.searchsorted(last, b).tolist()
    a, b, more = a.tolist(), b.tolist(), more.tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(last) + 1)
    score, before, waiting = [0.0] * len(a), [-1] * len(a), []
    for j in range(len(a)):
        while waiting and waiting[0][0] < a[j]:  # a stretch can only follow those whose last seed starts before it
            _, i = heapq.heappop(waiting)
            entry, r = (score[i] + _GAP_COST * (a[i] + b[i] + 2 * (more[i] + SEED_WORDS)), i), rank[i]
            while r < len(tree):
                tree[r] = max(tree[r], entry)
                r += r & -r
        best, r = (-np.inf, -1), upto[j]
        while r > 0:
            best = max(best, tree[r])
            r -= r & -r
        gained = best[0] - _GAP_COST * (a[j] + b[j])
        score[j] = SEED_WORDS + more[j] + max(0.0, gained)
        before[j] = best[1] if gained > 0 else -1
        heapq.heappush(waiting, (a[j] + more[j], j))
    chains, used = [], [False] * len(a)
    for j in sorted(range(len(a)), key=lambda j: -score[j]):
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append(j)
            j = before[j]
        if chain:
            chains.append(chain[::-1])
    return chains


def _extension(x: np.ndarray, y: np.ndarray) -> int:
    """How many words to add along two texts: equal ones count 1, others -2, until 8 below the best."""
    longest = min(len(x), len(y))
    if not longest:
        return 0
    n = min(longest, 400)
    while True:
        total = np.cumsum(np.where(x[:n] == y[:n], 1, -2))
        below = np.flatnonzero(np.maximum.accumulate(np.maximum(total, 0)) - total > 8)
        if len(below) or n == longest:
            break
        n = min(longest, 4 * n)
    total = total[: below[0] if len(below) else n]
    return int(np.argmax(total)) + 1 if len(total) and total.max() > 0 else 0


def _equal_between(x: np.ndarray, y: np.ndarray) -> int:
    """Equal words of two stretches, aligned from both ends with one gap at the best place."""
    n = min(len(x), len(y))
    left = np.concatenate([[0], np.cumsum(x[:n] == y[:n])])
    right = np.concatenate([[0], np.cumsum(x[::-1][:n] == y[::-1][:n])])
    return int((left + right[::-1]).max())


def align(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, more: np.ndarray, alike: float = 0.7) -> list[tuple[int, int, int, int]]:
    """Passages that two texts share, as word ranges (start and end in ``x``, start and end in ``y``).

    ``a``, ``b`` and ``more`` are their common stretches.  At least the share
    ``alike`` of a passage's words are equal; a chain with fewer is cut at its
    widest gap.
    """
    found = []
    for chain in best_chains(a, b, more):
        ca, cb, cm = a[chain], b[chain], more[chain]
        gaps = np.maximum(ca[1:] - ca[:-1], cb[1:] - cb[:-1]) - cm[:-1]
        equal = np.cumsum([0, *(_equal_between(x[i:j], y[k:m]) for i, j, k, m in zip(ca, ca[1:], cb, cb[1:]))])
        parts = [(0, len(chain) - 1)]
        while parts:
            f, t = parts.pop()
            i, k = ca[f], cb[f]
            j, m = min(ca[t] + cm[t] + SEED_WORDS, len(x)), min(cb[t] + cm[t] + SEED_WORDS, len(y))
            if f < t and (gaps[f:t].max() > _LONGEST_GAP or equal[t] - equal[f] + cm[t] + SEED_WORDS < alike * max(j - i, m - k)):
                cut = f + int(np.argmax(gaps[f:t]))
                parts += [(f, cut), (cut + 1, t)]
                continue
            back, on = _extension(x[:i][::-1], y[:k][::-1]), _extension(x[j:], y[m:])
            found.append((int(i - back), int(j + on), int(k - back), int(m + on)))
    return found


def _align_rows(part: pa.RecordBatch) -> pa.RecordBatch:
    rows: list[tuple[int, int, int, int]] = []
    (ha, fa), (hb, fb) = _seeds(part.column("words")), _seeds(part.column("other_words"))
    for n, (text, other, x, y) in enumerate(zip(*(part.column(c).to_pylist() for c in ("text_hash", "other", "words", "other_words")))):
        stretches = common_stretches(ha[fa[n] : fa[n + 1]], hb[fb[n] : fb[n + 1]])
        for i, j, k, m in align(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2"), *stretches):
            rows += [(text, other, i, j), (other, text, k, m)]
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["text_hash", "other", "start", "end"])


def _surroundings(part: pa.RecordBatch) -> pa.RecordBatch:
    """Keys that texts share where they hold the same run of eight words and continue alike.

    A key stands for a run in one of the text's ``pieces`` and for the least
    hash of the three-word runs within 20 words before or after the piece.  Two
    texts whose surroundings overlap by half share one of the eight keys of a
    run with a chance of 99.6 %.
    """
    texts = part.column("words").to_pylist()
    first = np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts], dtype=np.int64)])
    words = mixed(np.frombuffer(b"".join(texts), "<u2").astype(np.uint64) + np.uint64(1))
    padded = np.concatenate([words, np.zeros(SEED_WORDS, np.uint64)])
    hashes = lambda size: mixed(sum(padded[j : len(words) + j] * np.uint64(2 * j + 1) for j in range(size)))
    runs, threes = hashes(SEED_WORDS), hashes(3)
    pieces = part.column("pieces")
    text = np.repeat(np.arange(len(texts)), np.asarray(pieces.value_lengths()))
    start, end = (np.asarray(pieces.flatten().field(c), np.int64) + first[text] for c in ("start", "end"))
    held = np.maximum(end - start - SEED_WORDS + 1, 0)
    piece = np.repeat(np.arange(len(start)), held)
    run = runs[start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(held) - held, held)]
    number, keys, numbers = np.asarray(part.column("number"))[text], [], []
    for side, begin in enumerate((start - _AROUND_WORDS, end)):
        at = begin[:, None] + np.arange(_AROUND_WORDS - 2)
        inside = (at >= first[text][:, None]) & (at + 3 <= first[text + 1][:, None])
        near, some = threes[np.where(inside, at, 0)] if len(threes) else np.zeros(at.shape, np.uint64), inside.any(axis=1)
        for salt in range(_AROUND_HASHES):
            least = np.where(inside, mixed(near + np.uint64(salt)), np.uint64(2**64 - 1)).min(axis=1, initial=np.uint64(2**64 - 1))
            keys.append(mixed(run ^ mixed(least[piece] + np.uint64(2 * salt + side)))[some[piece]])
            numbers.append(number[piece][some[piece]])
    return pa.record_batch({"key": pa.array(np.concatenate(keys).view(np.int64)), "number": pa.array(np.concatenate(numbers), pa.int64())})


def _aligned(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The stretches that the texts of each pair share, each with the smallest other text that shares it."""
    other = words.select(F.col("number").alias("other_number"), F.col("text_hash").alias("other"), F.col("words").alias("other_words"))
    both = pairs.join(words, "number").join(other, "other_number").select("text_hash", "other", "words", "other_words")
    shared = both.mapInArrow(each_slice(_align_rows, "words", "other_words"), "text_hash long, other long, start int, end int")
    return shared.groupBy("text_hash", "start", "end").agg(F.min("other").alias("other"))


def _joined(spans: DataFrame, other: str) -> DataFrame:
    """Join the spans of each text that touch or lie up to two words apart; ``other`` becomes its minimum."""
    in_text = Window.partitionBy("text_hash").orderBy("start", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    pieces = spans.withColumn("new", F.when(F.col("start") <= before + 2, 0).otherwise(1)).withColumn("piece", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy("text_hash", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(other).alias(other))


def _further_pairs(shared: DataFrame, words: DataFrame, pairs: DataFrame, least_words: int) -> DataFrame:
    """Pairs of texts, not compared so far, that share a piece shorter than ``least_words`` and continue alike around it."""
    short = _joined(shared, "other").where(F.col("end") - F.col("start") < least_words)
    pieces = short.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("pieces"))
    around = words.join(pieces, "text_hash").select("number", "words", "pieces")
    keys = saved(around.mapInArrow(each_slice(_surroundings, "words"), "key long, number long"), "surroundings")
    # Minima are taken before the shuffle, and keys of a single text end here.
    least = keys.groupBy("key").agg(F.min("number").alias("other_number"), F.max("number").alias("last")).where("other_number < last").drop("last")
    found = keys.join(least, "key").where("number > other_number").select("number", "other_number").distinct()
    return found.join(pairs, ["number", "other_number"], "left_anti")


def repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id") -> DataFrame:
    """List the passages of ``least_words`` words or more that each document shares with others.

    Every text that holds a run of eight words is compared with one text of
    those that hold it, so a passage in very many documents costs one comparison each.
    Where they share less than ``least_words``, it is also compared with texts
    that hold the run amid similar words.
    Neighbouring shared stretches are joined, whichever texts they come from.

    Returns ``id``, ``start`` and ``end`` (word numbers from 0, end exclusive)
    and ``other_id``, the smallest id of a document that shares the passage or
    part of it.  Equal texts repeat as a whole.  Rows with null or wordless
    texts, and texts that share nothing, have no passages.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    sketched = texts.select("text_hash", "text").mapInArrow(each_slice(_sketch, "text"), "text_hash long, words binary")
    words = saved(sketched.groupBy("text_hash").agg(F.first("words").alias("words")).withColumn("number", F.monotonically_increasing_id()), "words")
    total = words.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    # Many small buckets spread evenly; from some billion words on, each holds about four million.
    buckets = max(1, min(1024, total // 4096), total >> 23)
    dealt = words.select("number", "words").mapInArrow(each_slice(_dealt(buckets), "words"), "bucket int, runs binary, texts binary")
    pairs = saved(dealt.groupBy("bucket").applyInArrow(_partners, "number long, other_number long").distinct(), "pairs")
    shared = saved(_aligned(pairs, words), "shared")
    further = saved(_further_pairs(shared, words, pairs, least_words), "pairs")
    shared = shared.union(saved(_aligned(further, words), "shared"))

    copies = texts.groupBy("text_hash").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    ids = saved(copies, "copies")
    whole = ids.where("rows > 1").join(words.select("text_hash", F.expr("cast(octet_length(words) / 2 as int)").alias("end")), "text_hash")
    spans = shared.join(ids.select(F.col("text_hash").alias("other"), F.col("least").alias("other_id")), "other").select("text_hash", "start", "end", "other_id")
    spans = spans.union(whole.select("text_hash", F.lit(0), "end", "least"))
    passages = _joined(spans, "other_id").where(F.col("end") - F.col("start") >= least_words).drop("piece")
    return texts.select("id", "text_hash").join(saved(passages, "passages"), "text_hash").select("id", "start", "end", "other_id")
