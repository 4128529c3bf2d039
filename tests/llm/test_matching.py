"""Decontamination, near-duplicates and repeated passages against plain Python."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_near_duplicates
from starling.llm.decontamination import contamination
from starling.llm.near_dedup import CELLS, near_duplicates, shingle_weights
from starling.llm.substring_dedup import _extension, repeated_passages
from starling.llm.words import counted_shingles, split_words

from .conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_for_every_window(spark, docs_of):
    item = prose(50, 25)
    texts = [prose(3), f"{prose(4)} {item.upper()} {prose(5)}", item[: len(item) // 2], "ÉTÉ x été", None, "", f"{item} {item}", "one two, THREE four"]
    items = [(1, item), (2, "two three"), (3, None), (4, "--"), (10, item), (5, "été"), (5, "été")]
    docs, bench = docs_of(texts), spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        have, hit, found = words(text), set(), set()
        for item_id, item_text in items:
            w = words(item_text)
            for window in (w[j : j + 10] for j in range(max(1, len(w) - 9)) if w):
                for j in range(len(have) - len(window) + 1):
                    if have[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        found.add(str(item_id))
        expected[i] = (len(have), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert got == expected
    assert contamination(docs.limit(0), bench).count() == 0
    assert {r.n_hit for r in contamination(docs, bench.limit(0)).collect()} == {0}


def test_near_copies_share_a_group_and_others_do_not(docs_of, odd_docs):
    base = prose(7, 200).split()
    edited = [*base]
    edited[100] = "changed"
    texts = [" ".join(base), " ".join(edited), " ".join(base), " ".join(base[:60]) + " " + prose(8), prose(9), None, ""]
    assert {r.id: r.group_id for r in near_duplicates(docs_of(texts)).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.id: r.group_id for r in rows} == {i: 5 if i == 6 else i for i in range(10)}


def test_one_near_copy_stays_where_ids_repeat_or_are_null(spark):
    base = prose(70, 200)
    for ids in ((1, 1, 1), (None, None, None), (None, 2, 2)):
        rows = [(i, f"{base} {end}") for i, end in zip(ids, ("one", "two", "three"))] + [(9, prose(71)), (9, None)]
        kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
        assert sorted(str(r.text)[:20] for r in kept) == sorted([base[:20], prose(71)[:20], "None"])


def test_repeated_passages_are_found_where_words_differ(docs_of, odd_docs):
    passage = prose(20, 80).split()
    fuzzy = [*passage]
    fuzzy[40] = "other"
    del fuzzy[50]
    texts = [f"{prose(21)} {' '.join(passage)} {prose(22)}", f"{prose(23, 30)} {' '.join(fuzzy)}", prose(24), " ".join(passage[:20])]
    found = {r.id: (r.start, r.end, r.other_id) for r in repeated_passages(docs_of(texts)).collect()}
    assert found == {0: (120, 200, 1), 1: (30, 109, 0)}
    assert {(r.id, r.start) for r in repeated_passages(odd_docs).collect()} == {(8, 0)}


def test_passages_with_a_changed_word_every_few_words_are_found(docs_of):
    texts, expected = [], {}
    for i in range(24):
        passage = prose(100 + i, 60).split()
        # Made-up edits, so that no two copies share more than 9 to 14 words in a row.
        edited = [f"edit{j}" if j % (10 + i % 6) == 9 else w for j, w in enumerate(passage)]
        texts += [f"{prose(200 + i, 40)} {' '.join(passage)} {prose(300 + i, 40)}", f"{prose(400 + i, 30)} {' '.join(edited)} {prose(500 + i, 40)}"]
        last = max(j for j in range(60) if passage[j] != edited[j])
        end = 60 if last < 57 else last  # one or two equal words don't outweigh a changed one
        expected |= {2 * i: (40, 40 + end, 2 * i + 1), 2 * i + 1: (30, 30 + end, 2 * i)}
    assert {r.id: (r.start, r.end, r.other_id) for r in repeated_passages(docs_of(texts)).collect()} == expected


def test_passages_around_a_stock_phrase_of_many_texts_are_found(docs_of):
    """The only words in a row that the two copies of a passage share are a phrase that 300 other texts hold too."""
    phrase, texts, expected = prose(600, 10), [], set()
    for i in range(20):
        before, after = prose(610 + i, 25).split(), prose(640 + i, 25).split()
        for copy in range(2):
            # Made-up edits: every seventh word differs between the copies.
            edited = [[f"edit{i}x{copy}" if j % 7 == 5 else w for j, w in enumerate(side)] for side in (before, after)]
            expected.add(len(texts))
            texts.append(f"{prose(700 + 2 * i + copy, 30)} {' '.join(edited[0])} {phrase} {' '.join(edited[1])} {prose(800 + 2 * i + copy, 30)}")
    texts += [f"{prose(1000 + i, 40)} {phrase} {prose(2000 + i, 40)}" for i in range(300)]
    found = {r.id: (r.start, r.end) for r in repeated_passages(docs_of(texts)).collect()}
    assert found.keys() == expected
    assert all(30 <= start and end <= 90 for start, end in found.values())


def test_texts_without_passages_and_empty_tables_give_no_rows(docs_of, odd_docs):
    assert repeated_passages(odd_docs.limit(0)).count() == 0
    assert near_duplicates(odd_docs.limit(0)).count() == 0
    assert repeated_passages(docs_of([None, "", "word", prose(1), prose(2)])).count() == 0


def test_long_passages_are_followed_to_their_end():
    x = np.arange(5000)
    assert _extension(x, x) == 5000
    assert _extension(x, np.where(x < 3000, x, -1)) == 3000
    assert _extension(x[:0], x) == 0


def test_a_whole_passage_survives_a_shorter_one_nearby(docs_of):
    long, short = prose(60, 52), prose(61, 30)
    texts = [f"{long} {prose(62 + i, 38)} {short}" for i in range(2)]
    assert {(r.id, r.start, r.end) for r in repeated_passages(docs_of(texts)).collect()} == {(0, 0, 52), (1, 0, 52)}


def test_groups_of_edited_copies_equal_those_of_comparing_all_pairs(docs_of):
    """Copies with few to many edits: some are linked through others only, some to none."""
    rng, base = random.Random(5), prose(30, 100).split()
    texts = []
    for i in range(60):
        copy = [*base]
        for at in rng.sample(range(100), i % 7):
            copy[at] = f"edit{i}x{at}" if i % 2 else f"edit{at}"
        texts.append(" ".join(copy[: 100 - i % 5]))
    docs = docs_of(texts)
    weights = shingle_weights(docs)
    sets = []
    for text in texts:
        with np.errstate(over="ignore"):
            found, times, _ = counted_shingles(split_words(pa.array([text])))
        sets.append({int(h): float(weights[int(h) % CELLS]) * int(n) for h, n in zip(found, times)})
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        common = sum(min(w, sets[j][h]) for h, w in sets[i].items() if h in sets[j])
        if common >= 0.8 * (sum(sets[i].values()) + sum(sets[j].values()) - common):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 50
    # Many bands make it certain that every similar pair shares one.
    assert {r.id: r.group_id for r in near_duplicates(docs, bands=40, rows=3).collect()} == dict(enumerate(group))
