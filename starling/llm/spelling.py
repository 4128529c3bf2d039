"""Group the spelling variants of words: each word with the much more frequent word that it may be a misspelling of.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  Letters are hashed to a few symbols, which makes the whole one-edit
neighbourhood of a reduced word small enough to write down.  A join of these
neighbourhoods with the reduced vocabulary finds every near pair, and the
original words decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks
from starling.llm.tables import saved
from starling.llm.words import SLICE_BYTES, mixed, sliced, text_bytes

ship_with_tasks(__name__)

_BASE = 0x9E3779B97F4A7C15

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: In UTF-8, this byte begins the letters from À to ÿ and nothing else.
_ACCENTED = 0xC3


def letter_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts begin and end (see ``words.text_bytes``).

    A word is a run of letters: A to Z, a to z, and U+00C0 to U+00FF.
    """
    accented = data == _ACCENTED
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data] | accented
    inside[2:-1] |= accented[:-1]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = at[(at > 0) & (at < len(data))]
    inner = np.unique(inner[inside[inner] & inside[inner + 1]])  # a word may end one text and another begin the next
    begins[inner] = ends[inner] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _counted(texts: pa.Array) -> pa.RecordBatch:
    """Each different word of some texts, ASCII letters in lower case, and how often it occurs."""
    data, at = text_bytes(texts)
    start, end = letter_runs(data, at)
    ends = np.concatenate([[0], np.cumsum(end - start)])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    letters = _LOWER[data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]]
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    counts = words.value_counts()
    return pa.record_batch({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")})


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (see ``letter_runs``; ASCII letters in lower case) occurs in all texts: ``word``, ``n``.

    Null texts have no words.  Every slice of texts is counted before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text_col, limit=8 * SLICE_BYTES):
                yield _counted(part.column(0))

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def reduced_hashes(words: list[str], symbols: int, edits: bool, step: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words of one length after their letters are reduced to ``symbols`` symbols, with the numbers of the words.

    With ``edits``, the hashes of all reduced words that result from replacing
    or deleting one symbol follow, each once for a word.  (What an insertion
    leads to has this word as its own deletion.)  At most about ``step``
    letters are worked on at a time.
    """
    length = len(words[0])
    letters = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)
    digits = mixed(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)
    powers, unbase = _powers(length + 1), np.uint64(pow(_BASE, -1, 2**64))
    sums = np.zeros((len(words), length + 1), np.uint64)
    np.cumsum(digits * powers[:length], axis=1, out=sums[:, 1:])
    whole = sums[:, -1:]
    yield np.arange(len(words)), mixed(whole[:, 0])
    if not edits:
        return
    width = max(1, step // len(words))
    for first in range(0, length, width):
        at = slice(first, min(first + width, length))
        for shift in range(1, symbols):
            other = (digits[:, at] - np.uint64(1) + np.uint64(shift)) % np.uint64(symbols) + np.uint64(1)
            replaced = whole + (other - digits[:, at]) * powers[at]
            yield np.repeat(np.arange(len(words)), replaced.shape[1]), mixed(replaced.ravel())
        deleted = sums[:, at] + (whole - sums[:, at.start + 1 : at.stop + 1]) * unbase
        # Deleting any symbol of a run of equal ones gives the same word.
        following = np.concatenate([digits[:, at.start + 1 : at.stop + 1], np.zeros((len(words), int(at.stop == length)), np.uint64)], axis=1)
        word, place = np.nonzero(digits[:, at] != following)
        yield word, mixed(deleted[word, place])


def _by_reduced_form(vocabulary: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """``vocabulary`` (``word``, ``n``) with the hash of each word's reduced form, or of all forms in its neighbourhood."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 20_000) for i in range(0, batch.num_rows, 20_000)):
                words = part.column("word").to_pylist()
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    with np.errstate(over="ignore"):
                        for which, hashes in reduced_hashes([words[i] for i in rows], symbols, edits):
                            taken = part.take(pa.array(rows[which]))
                            yield pa.record_batch({"form": pa.array(hashes.view(np.int64)), "word": taken.column("word"), "n": taken.column("n")})

    return vocabulary.select("word", "n").mapInArrow(hashed, "form long, word string, n long")


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``vocabulary`` holds each ``word`` once, with its count ``n``.  Returns
    ``word``, ``n``, ``near`` and ``near_n``.  More ``symbols`` make larger
    neighbourhoods and fewer pairs to compare; the result is the same.
    """
    around = _by_reduced_form(vocabulary, symbols, edits=True)
    forms = _by_reduced_form(vocabulary, symbols, edits=False).select("form", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Both sides grow with the vocabulary, so neither is broadcast at any size.
    pairs = around.join(forms.hint("merge"), "form").where("abs(char_length(word) - char_length(near)) <= 1 and levenshtein(word, near, 1) = 1")
    # Only the longer word's deletions lead to the shorter one; replacements lead both ways.
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    there = F.struct("word", "n", "near", "near_n")
    both = F.when(F.char_length("word") > F.char_length("near"), F.array(there, back)).otherwise(F.array(there))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def spelling_variants(counts: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """For every word, the more frequent word that it is probably a variant of, and where that leads.

    ``counts`` holds each ``word`` once with its count ``n`` (see
    ``word_counts``).  Words of fewer than ``least_letters`` letters or
    ``least_count`` occurrences are left out: among short words most near ones
    are different words, and most rare words have no reliable count.

    Returns ``word``, ``form`` (the most frequent near word, where it occurs at
    least ``ratio`` times as often; of equally frequent ones the first in
    code-point order; else null), ``root`` (the last word when forms are
    followed from this one), ``n``, ``n_near`` and ``form_n``.
    """
    words = saved(counts.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"), "words")
    best = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    form_n = -F.col("best.n")
    frequent = form_n >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, form_n).alias("form_n")
    )
    forms = saved(forms, "forms")
    return forms.join(_roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow the links ``word`` to ``root`` to their ends.  Each round doubles the steps taken; counts grow along the way, so there are no rings."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links
