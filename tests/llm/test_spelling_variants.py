"""Spelling variants against a plain restatement. All words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from ledgerlight.llm import spelling_variants as variants


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def restated(texts, shortest=7, least=2, ratio=10):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) <= 1 and edits_between(w, word) == 1]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = [n, len(near), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *rows[word])
    return rows


def misspelt(word, draw):
    at = draw.randrange(len(word) + 1)
    letter = draw.choice("abzéÿ")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    base = ["aaaaaaa", "aaaaaaaa", "mississippi", "élégance", "bookkeeper", "abababab", "Caterpillar" * 4]
    words = [w for w in base for _ in range(300)]
    for _ in range(4):
        words += [misspelt(w, draw) for w in draw.choices(words, k=400) for _ in range(draw.choice([1, 2, 5]))]
    draw.shuffle(words)
    lines = [draw.choice([" ", ", ", "1", "Ж"]).join(words[n : n + 50]) for n in range(0, len(words), 50)]
    return [*lines, None, "", "...", "\U0001f600", "y" * 50_000, "y" * 50_001, "y" * 50_000 + " " + "y" * 50_001]


def result(spark, texts):
    rows = spark.createDataFrame([(t, "clash") for t in texts], "text string, n string")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(rows).collect()}


def test_equals_comparing_all_words(spark, texts, monkeypatch):
    want = restated([t for t in texts if len(t or "") < 50_000])
    want |= {"y" * n: (None, "y" * n, 2, 1, None) for n in (50_000, 50_001)}
    assert sum(row[1] != word and want[row[1]][0] is None for word, row in want.items()) > 100
    assert result(spark, texts) == want
    monkeypatch.setattr(variants, "MAX_BLOCK", 3)
    monkeypatch.setattr(variants, "WORDS_KEPT", 20)
    assert result(spark, texts) == want


def test_no_words(spark):
    assert result(spark, [None, "short words"]) == {}
    empty = spark.createDataFrame([], "text string")
    assert variants.spelling_variants(empty).count() == 0
