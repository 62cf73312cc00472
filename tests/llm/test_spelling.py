"""Spelling variants against brute force. All words are made up for the tests."""

import random
from collections import Counter

from tradeledger.llm import spelling


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def _words(n, letters, seed=3):
    draw = random.Random(seed)
    words = {"".join(draw.choice(letters) for _ in range(draw.randint(6, 9))) for _ in range(n)}
    for word in list(words)[: n // 2]:
        at = draw.randrange(len(word))
        words.add(word[:at] + draw.choice(["", "é", word[at] * 2]) + word[at + 1 :])
    return sorted(w for w in words if len(w) >= 6)


def test_scan_finds_every_pair_once():
    words = ["abc" + w for w in _words(150, "ab")]
    found = list(spelling.scan_sorted_words(words, 3))
    expected = [(i, j) for j in range(len(words)) for i in range(j) if _edits(words[i], words[j]) == 1]
    assert sorted(found) == sorted(expected) and len(found) > 50


def test_variants_equal_brute_force(spark):
    draw = random.Random(8)
    counts = {w: draw.choice([1, 4, 5, 6, 25, 30, 151, 900]) for w in _words(250, "abcé")}
    counts |= {"colour": 700, "colouur": 130, "coloouur": 20, "color": 900}
    texts = []
    for word, n in counts.items():
        texts += [(f"{word.replace('a', 'A')} 1{word}-" * (n // 2), "own"), (f"{word} " * (n % 2), "own")]
    texts += [(None, None), ("", ""), ("x" * 50_000, "long"), ("x" * 50_000, "long")]
    docs = spark.createDataFrame(texts, "text string, word string")
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert {w: r.n for w, r in found.items()} == kept
    form = {}
    for word, n in kept.items():
        near = [w for w in kept if _edits(word, w) == 1]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        form[word] = best if best and kept[best] >= 5 * n else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), form[word], kept.get(form[word]))
    for word in kept:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert found["coloouur"].root == "colour"
    assert max(Counter(r.root for r in found.values()).values()) > 2


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
