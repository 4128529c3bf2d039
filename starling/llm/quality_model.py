"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded by its letters, word lengths and repetitions; gated attention, learnt
from the document labels alone, weighs the passages, and the document's score
comes from their weighted mean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starling._shipping import ship_with_tasks
from starling.llm.labels import fit_on_sample
from starling.llm.words import each_slice, shingles, split_words, text_bytes, text_slices

ship_with_tasks(__name__)

PASSAGE_WORDS = 128
#: Kinds of bytes that are counted: each ASCII character, and one kind for all others.
_KIND = np.minimum(np.arange(256), 128)
_FEATURES = 129 + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of 128 words, and the first passage of each text. A text without words is one passage."""
    words = split_words(texts)
    data, at = text_bytes(texts)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], passages)
    head = np.repeat(words.first[:-1], passages) + nth * PASSAGE_WORDS
    tail = np.minimum(head + PASSAGE_WORDS, np.repeat(words.first[1:], passages))
    starts = np.append(words.start, len(data))
    begin = np.where(nth == 0, np.repeat(at[:-1], passages), starts[np.minimum(head, len(words.start))])
    size = np.diff(np.append(begin, len(data)))
    owner = np.repeat(np.arange(first[-1]), size)
    kinds = np.bincount(owner * 129 + _KIND[data], minlength=first[-1] * 129).reshape(-1, 129) / np.maximum(size, 1)[:, None]

    def mean(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=float)])
        return (sums[tail] - sums[head]) / np.maximum(tail - head, 1)

    length = words.end - words.start
    # How many of the text's own five-word runs it has more than once, passage by passage.
    runs, run_first = shingles(words)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), np.diff(run_first))
    _, same, times = np.unique(text << np.uint64(48) | runs >> np.uint64(16), return_inverse=True, return_counts=True)
    again = np.zeros(len(length))
    again[words.first[:-1].repeat(np.diff(run_first)) + np.arange(len(runs)) - run_first[:-1].repeat(np.diff(run_first))] = times[same] > 1
    more = [mean(length) / 10, np.sqrt(np.maximum(mean(length**2) - mean(length) ** 2, 0)) / 10, mean(again), np.log1p(tail - head), np.log1p(np.repeat(counts, passages))]
    return np.column_stack([np.sqrt(kinds), *more]).astype(np.float32), first


class AttentionModel:
    """Gated attention over encoded passages, fitted by Adam on the log loss of the document labels."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (_FEATURES, hidden), "encode_bias": (hidden,), "view": (hidden, gate), "gate": (hidden, gate), "attend": (gate,), "out": (hidden,), "bias": (1,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(_FEATURES), np.ones(_FEATURES)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        lift = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        attention = lift / np.repeat(np.add.reduceat(lift, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * h, starts)
        return h, view, gate, attention, bag, 1 / (1 + np.exp(-(bag @ w["out"] + w["bias"])))

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.01) -> AttentionModel:
        if not len(labels):
            return self
        self.mean, self.scale = x.mean(0), x.std(0) + 0.01
        x, w = (x - self.mean) / self.scale, self.weights
        sizes = np.diff(first)
        slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            h, view, gate, attention, bag, score = self._forward(x, first)
            error = (score - labels) / len(labels)
            to_bag = np.repeat(error, sizes)[:, None] * w["out"]
            to_attention = attention * (((h - np.repeat(bag, sizes, 0)) * to_bag).sum(1))
            to_view = to_attention[:, None] * w["attend"] * gate * (1 - view**2)
            to_gate = to_attention[:, None] * w["attend"] * view * gate * (1 - gate)
            to_h = (attention[:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - h**2)
            slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "view": h.T @ to_view, "gate": h.T @ to_gate, "attend": (view * gate).T @ to_attention, "out": bag.T @ error, "bias": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-4 * w[k]
                slow[k] += 0.1 * (slope - slow[k])
                fast[k] += 0.01 * (slope**2 - fast[k])
                w[k] -= rate * slow[k] / (1 - 0.9**step) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, first)[-1]


def learn_quality(docs: DataFrame, labels: DataFrame, positives: int = 1500, negatives: int = 1500) -> AttentionModel:
    """Fit a model to at most ``positives`` good and ``negatives`` bad documents that are labelled and not held out."""
    model = AttentionModel()
    vars(model).update(fit_on_sample(docs, labels, "quality", positives, negatives, _fitted))
    return model


def _fitted(texts: pa.Array, good: np.ndarray) -> dict[str, object]:
    """The state of a model fitted to some texts; without any it scores every text alike."""
    model = AttentionModel()
    if not len(good):
        model.weights = {name: np.zeros_like(w) for name, w in model.weights.items()}
        return vars(model)
    with np.errstate(over="ignore"):
        parts = [encode_passages(part) for part in text_slices(texts)]
    first = np.cumsum(np.concatenate([[0], *[np.diff(f) for _, f in parts]]))
    return vars(model.fit(np.concatenate([x for x, _ in parts]), first, good))


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``quality_score``, the probability of a good label, to every document. A null text counts as empty; an existing column of that name is replaced."""
    docs = docs.drop("quality_score")
    held = docs.sparkSession.sparkContext.broadcast(vars(model))
    names = docs.columns

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        fitted = AttentionModel()
        vars(fitted).update(held.value)
        scores = fitted.score(*encode_passages(part.column(part.schema.get_field_index("text"))))
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(scores.astype(float))], names=[*names, "quality_score"])

    return docs.mapInArrow(each_slice(score, "text"), T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))
