"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from starling.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé", k=rng.randint(5, 8))) for _ in range(n)]
    return words + [w[:i] + w[i + 1 :] for w in words[: n // 2] for i in [rng.randrange(len(w))]] + ["aaaaaaa", "aaaaaa", "aaaaaaaa", "x" * 3000, "x" * 2999 + "y"]


def test_near_words_are_those_of_all_pairs(spark):
    words = sorted(set(made_up_words(1, 400)))
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(expected) > 500
    vocabulary = spark.createDataFrame([(w, 7) for w in words], "word string, n long")
    for symbols in (2, 8):
        found = [(r.word, r.near) for r in near_words(vocabulary, symbols).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_variants_follow_the_most_frequent_near_word(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([3, 5, 6, 30, 31, 200, 1200]) for w in made_up_words(3, 300)} | {"zzzzzzz": 5, "zzzzzzy": 30, "zzzzzyy": 200}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    assert any(forms.get(v) for v in forms.values())  # some chains
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert len(found) == len(words)


def test_words_are_counted_over_whole_texts(odd_docs, docs_of):
    def counted(docs):
        return {r.word: r.n for r in word_counts(docs).collect()}

    texts = [r.text or "" for r in odd_docs.collect()] + ["Ünder ÀB÷c x1y Straße 語word", "ends", "Ends"]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert counted(odd_docs.union(docs_of(texts[-3:]))) == expected
    assert counted(odd_docs.limit(0)) == {} and spelling_variants(word_counts(odd_docs.limit(0))).count() == 0
