"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Every word is toxic or not.  A word's identity, its beginning (for inflected
words), the words beside it and the tag before it decide; forward-backward passes give each word's marginal
probability, and a document's score is the probability that any word is toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starling._shipping import ship_with_tasks
from starling.llm.labels import fit_on_sample
from starling.llm.words import Words, each_slice, split_words, text_bytes, text_slices

ship_with_tasks(__name__)

_CELLS = 2**18
_RUN = 64
#: Bytes of a word's beginning that serve as features, after the word itself.
_STEMS = (4, 5, 6, 7)


class Tagger(NamedTuple):
    """Weights of the field: ``words[j]`` for the ``j``-th feature of a word, by hash; ``moves`` from tag to tag."""

    words: np.ndarray
    bias: float
    moves: np.ndarray


def token_labels(names: np.ndarray, text: np.ndarray, toxic: np.ndarray, evidence: float = 20.0) -> np.ndarray:
    """Label the words of labelled documents: toxic ones are those that toxic documents hold far too often.

    The evidence is the log likelihood ratio of the toxic documents that hold
    the word, or words that begin alike, against the share of toxic documents.
    Few documents give little evidence for any word, so 0.55 of the
    strongest word's is always enough for a whole word.  ``names`` holds the hashes of each word and its
    beginnings (the whole word first), ``text`` the number of its document.
    """
    share = max(toxic.mean(), 1e-9) if len(toxic) else 1.0
    tagged = np.zeros(len(text), bool)
    for nth, hashes in enumerate(names):
        at = np.unique(hashes, return_inverse=True)[1]
        pairs = np.unique(at * len(toxic) + text)
        at_name, in_text = np.divmod(pairs, max(1, len(toxic)))
        holds, bad = np.bincount(at_name), np.bincount(at_name, toxic[in_text])
        strength = np.where(bad >= 0.9 * holds, bad * np.log((bad + 1e-9) / holds / share), 0)
        enough = min(evidence, max(0.55 * strength.max(), 1e-9)) if not nth and len(strength) else evidence
        found = strength >= enough
        tagged |= found[at] if len(at) else False
    return tagged & (toxic[text] > 0)


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into runs of up to 64 words: the word at each place of each run, and whether there is one."""
    counts = np.diff(first)
    runs = -(-counts // _RUN)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    at = (np.repeat(first[:-1], runs) + nth * _RUN)[:, None] + np.arange(_RUN)
    return at, at < np.repeat(first[1:], runs)[:, None]


def _cells(words: Words) -> np.ndarray:
    """The weight cells of every word's features: itself, its beginnings, the word before and the word after (0: none)."""
    cell = lambda hashes: (hashes % np.uint64(_CELLS - 1)).astype(np.int32) + 1
    own = cell(words.hashes)
    stems = [np.where(words.end - words.start >= n, cell(words.prefixes(n)), 0) for n in _STEMS]
    before, after = np.roll(own, 1), np.roll(own, -1)
    filled = np.diff(words.first) > 0
    before[words.first[:-1][filled]] = 0
    after[words.first[1:][filled] - 1] = 0
    return np.stack([own, *stems, before, after])


def marginals(odds: np.ndarray, there: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over runs (rows): each word's probability of being toxic, and of each pair of tags with the word before.

    ``odds`` holds the words' log odds, ``moves`` the weights of going from one tag to the next.
    """
    lift = np.stack([np.ones_like(odds), np.exp(np.clip(odds, -30, 30))])
    lift[:, ~there] = 1
    step = np.exp(moves)
    ahead, back = np.empty_like(lift), np.ones_like(lift)
    ahead[:, :, 0] = lift[:, :, 0]
    for t in range(_RUN):
        if t:
            ahead[:, :, t] = (step.T @ ahead[:, :, t - 1]) * lift[:, :, t]
        ahead[:, :, t] /= ahead[:, :, t].sum(0)
    for t in range(_RUN - 2, -1, -1):
        back[:, :, t] = np.where(there[:, t + 1], step @ (lift[:, :, t + 1] * back[:, :, t + 1]), 1)
        back[:, :, t] /= back[:, :, t].sum(0)
    single = ahead * back
    pairs = ahead[:, None, :, :-1] * step[:, :, None, None] * (lift * back)[None, :, :, 1:]
    pairs = np.where(there[:, 1:], pairs / pairs.sum((0, 1)), 0)
    return single[1] / single.sum(0), pairs.sum((2, 3))


def fit_tagger(texts: pa.Array, toxic: np.ndarray, rounds: int = 30, rate: float = 0.3) -> Tagger:
    """Fit the field to the labelled words by gradient steps on its conditional log likelihood."""
    names, counts, parts = [np.zeros((1 + len(_STEMS), 0), np.uint32)], [np.zeros(1, np.int64)], list(text_slices(texts))
    with np.errstate(over="ignore"):
        for part in parts:
            words = split_words(part)
            names.append((np.stack([words.hashes, *map(words.prefixes, _STEMS)]) >> np.uint64(32)).astype(np.uint32))
            counts.append(np.diff(words.first))
    names, first = np.concatenate(names, 1), np.cumsum(np.concatenate(counts))
    tags = token_labels(names, np.repeat(np.arange(len(toxic)), np.diff(first)), toxic)
    del names
    at, there = _runs(first)
    hot = (tags[np.minimum(at, len(tags) - 1)] & there).any(1) if len(tags) else np.zeros(0, bool)
    # All runs with toxic words, and an even sample of a few thousand others.
    rest = np.flatnonzero(~hot)
    chosen = np.sort(np.concatenate([np.flatnonzero(hot), rest[:: max(1, len(rest) // 3000)]]))
    weights, bias, moves = np.zeros((3 + len(_STEMS), _CELLS), np.float32), -3.0, np.zeros((2, 2))
    if not hot.any():
        return Tagger(weights, -20.0, moves)
    at, there = np.minimum(at[chosen], len(tags) - 1), there[chosen]
    told = tags[at[there]].astype(float)
    # Features of the chosen words only, slice by slice: those of all words would take most of the memory.
    used, done = np.zeros((len(weights), len(told)), np.int32), 0
    with np.errstate(over="ignore"):
        for part in parts:
            cells = _cells(split_words(part))
            here = np.flatnonzero((at[there] >= done) & (at[there] < done + cells.shape[1]))
            used[:, here] = cells[:, at[there][here] - done]
            done += cells.shape[1]
    truth, both = (tags[at] & there).astype(int), there[:, 1:]
    pairs = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    odds, speed = np.zeros(at.shape), np.full(weights.shape, 1e-8, np.float32)
    bias_speed, move_speed = 1e-8, np.full((2, 2), 1e-8)
    # Neighbours say less than the word itself, so their weights move more slowly.
    rates = [rate] * (1 + len(_STEMS)) + [rate / 10] * 2
    for _ in range(rounds):
        odds[there] = bias + sum(w[u] for w, u in zip(weights, used))
        chance, expected = marginals(odds, there, moves)
        error = told - chance[there]
        for w, u, v, r in zip(weights, used, speed, rates):
            slope = np.bincount(u, error, _CELLS)
            v += slope**2
            w += r * slope / np.sqrt(v)
        bias_speed += error.sum() ** 2
        bias += rate * error.sum() / bias_speed**0.5
        move_speed += (pairs - expected) ** 2
        moves += 0.1 * rate * (pairs - expected) / np.sqrt(move_speed)
    return Tagger(weights, bias, moves)


def tag_words(tagger: Tagger, words: Words) -> np.ndarray:
    """Every word's probability of being toxic."""
    if not len(words.hashes):
        return np.zeros(0)
    cells = _cells(words)
    odds = tagger.bias + sum(w[c] for w, c in zip(tagger.words, cells))
    at, there = _runs(words.first)
    out = np.zeros(len(odds))
    # Runs in which no word comes near being toxic need no passes.
    near = np.maximum.reduceat(odds, at[:, 0]) > -4
    at, there = at[near], there[near]
    chance, _ = marginals(odds[np.minimum(at, len(odds) - 1)], there, tagger.moves)
    out[at[there]] = chance[there]
    return out


def toxic_spans(docs: DataFrame, tagger: Tagger, threshold: float = 0.5) -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and ``toxic_spans`` (code points ``start``, ``end`` of toxic words) to every document.

    A null or wordless text scores 0 and has no spans.  Existing columns of
    these names are replaced.
    """
    docs = docs.drop("toxic_score", "toxic_spans")
    held = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    names = docs.columns

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column(part.schema.get_field_index("text"))
        words = split_words(texts)
        chance = tag_words(Tagger(*held.value), words)
        clean = np.concatenate([[0], np.cumsum(np.log1p(-np.clip(np.where(chance > 0.05, chance, 0), 0, 1 - 1e-9)))])
        scores = 1 - np.exp(clean[words.first[1:]] - clean[words.first[:-1]])
        data, begin = text_bytes(texts)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
        spans: list[list[dict[str, int]]] = [[] for _ in range(part.num_rows)]
        text = words.text_of()
        for i in np.flatnonzero(chance >= threshold):
            first = points[begin[text[i]]]
            spans[text[i]].append({"start": int(points[words.start[i]] - first), "end": int(points[words.end[i]] - first)})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(scores, 0, 1)), pa.array(spans, kind)], names=[*names, "toxic_score", "toxic_spans"])

    span = T.StructType().add("start", "integer").add("end", "integer")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxic_score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))])
    return docs.mapInArrow(each_slice(score, "text"), schema)


def learn_tagger(docs: DataFrame, labels: DataFrame, positives: int = 1000, negatives: int = 2500) -> Tagger:
    """Fit a tagger to at most ``positives`` toxic and ``negatives`` clean documents that are labelled and not held out."""
    return Tagger(*fit_on_sample(docs, labels, "toxic", positives, negatives, lambda texts, toxic: tuple(fit_tagger(texts, toxic))))
