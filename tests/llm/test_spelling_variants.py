"""Spelling variants equal a search over all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rollstats.llm.spelling_variants import near_words, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _by_all_pairs(texts, min_length=7, min_count=2, ratio=10):
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts if text for run in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinrstéÉ") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    texts: list[str | None] = [None, "", "  ", "12 34", "Variant " * 1000 + "variamt " * 50 + "vbriamt " * 3, "x" * 3000 + " " + "x" * 3001]
    texts += [texts[-1], "École-écoles ÉCOLES ×÷×÷×÷× ×÷×÷×÷××"] * 2
    for word in words:
        for _ in range(rng.choice([1, 3, 40])):
            at = rng.randrange(len(word))
            other = rng.choice([word, word, word[:at] + word[at + 1 :], word[:at] + "e" + word[at:], word[:at] + "a" + word[at + 1 :]])
            texts.append(f"{word} {other.upper() if rng.random() < 0.2 else other}. {word}")
    return texts


def test_equal_to_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = sorted(map(tuple, spelling_variants(docs).collect()))
    assert got == _by_all_pairs(texts)
    assert ("vbriamt", "variamt", "variant", 3, 1, 50) in got
    assert sum(row[1] is not None for row in got) > 5


def test_large_blocks_are_cut_without_losing_a_pair(spark):
    words = sorted({w for t in _texts() if t for w in t.lower().split() if re.fullmatch("[a-zà-ÿ]+", w)})
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = sorted((a, b) for a in words for b in words if _one_edit(a, b))
    for block_words in (3, 4096):
        assert sorted((r.word, r.near) for r in near_words(rows, block_words).collect()) == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("1 2",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)
