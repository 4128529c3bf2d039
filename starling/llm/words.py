"""Split whole columns of text into hashed words with numpy.

A word is a run of letters and digits: ASCII letters in lower case, ASCII
digits, and every non-ASCII character.  Texts are worked on in slices of a few
megabytes, so memory stays bounded however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starling._shipping import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 1_000_000

_FOLDED = np.zeros(256, np.uint8)
_FOLDED[48:58] = np.arange(48, 58)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Words(NamedTuple):
    """The words of several texts, one after another; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; a shorter word has its own hash."""
        end = np.minimum(self.end, self.start + size)
        return mixed((self.sums[end] - self.sums[self.start]) * _powers(_UNBASE, len(self.sums))[self.start])

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2 ** 64; those for usual slices are kept."""
    kept = _KEPT_POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 2 * SLICE_BYTES:
            _KEPT_POWERS[int(base)] = kept
    return kept[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (every input bit changes about half of the output bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins (and the last one ends). Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    """Hash every word of every text; equal words have equal hashes in any text and any process."""
    data, at = text_bytes(column)
    folded = _FOLDED[data]
    inside = np.concatenate([[False], folded > 0, [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = at[(at > 0) & (at < len(data))]
    inner = np.unique(inner[inside[inner] & inside[inner + 1]])  # a word may end one text and another begin the next
    begins[inner] = ends[inner] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * _powers(_BASE, len(data)), out=sums[1:])
    # Dividing by the power at the word's start makes its hash independent of where it stands.
    return Words(mixed((sums[end] - sums[start]) * _powers(_UNBASE, len(data))[start]), np.searchsorted(start, at), start, end, sums)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where those of each text begin, as in ``Words.first``.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    counts = np.diff(words.first)
    whole = np.zeros(n, np.uint64)
    for j in range(size):
        whole = whole * _BASE + padded[j : n + j]
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    keep = left >= size
    for first, count in zip(words.first[:-1][(counts > 0) & (counts < size)], counts[(counts > 0) & (counts < size)]):
        short = np.uint64(count)
        for h in words.hashes[first : first + count]:
            short = np.multiply(short, _BASE, dtype=np.uint64) + h
        whole[first], keep[first] = short, True
    return mixed(whole[keep]), np.concatenate([[0], np.cumsum(keep)])[words.first]


def counted_shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles (48-bit hashes), how often each occurs there, and where each text's begin."""
    hashes, first = shingles(words, size)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort(text << np.uint64(48) | hashes >> np.uint64(16))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    starts = np.searchsorted(keys[new], np.arange(len(first), dtype=np.uint64) << np.uint64(48))
    return keys[new] & np.uint64(2**48 - 1), np.diff(np.append(new, len(keys))), starts


def sliced(batch: pa.RecordBatch, *text_cols: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of up to 50,000 rows with about ``limit`` bytes of text at most (one row at least)."""
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), np.int64) for c in text_cols)
    ends, first = np.cumsum(sizes), 0
    while first < batch.num_rows:
        upto = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + limit, "right")))
        yield batch.slice(first, min(upto - first, 50_000))
        first = min(upto, first + 50_000)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of bounded size."""
    for part in sliced(pa.record_batch({"text": texts}), "text"):
        yield part.column(0)


def each_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch], *text_cols: str) -> Callable:
    """For ``mapInArrow``: apply ``function`` to slices of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, *text_cols):
                with np.errstate(over="ignore"):
                    yield function(part)

    return run
