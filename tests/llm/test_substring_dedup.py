"""Removed bytes against a brute-force scan of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

from rollstats.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, first string, data string"


def by_hand(texts):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removed = [False] * len(data)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                removed[i : i + 100] = [True] * 100
            seen.add(window)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        runs = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        out[doc_id] = (len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 80))) for _ in range(8)]
    texts = {}
    for i in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            cut = rng.randint(0, len(p) // 2)
            parts += [p[cut : cut + rng.choice([99, 100, 101, 150, 900])], word()]
        texts[i] = " ".join(parts)
    texts |= {200: "", 201: "a" * 99, 202: "a" * 5000, 203: "ab" * 700, 204: "a" * 120, 205: texts[3], 206: texts[3], 207: "xyz" * 300 + texts[5]}
    rows = [(i, t, "", "") for i, t in texts.items()]
    rng.shuffle(rows)
    for parts in (1, 7):
        got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == by_hand(texts)


def test_texts_longer_than_a_chunk(spark):
    rng = random.Random(13)
    long = "".join(rng.choices("abcdefgh ", k=700_000))
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame([(1, long), (2, "y" + long[400_000:])], "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].n_spans, got[2].kept) == (0, 300_000, 1, b"y")


def test_odd_rows(spark):
    text = "some words " * 4 + "and then " * 3 + "".join(map(str, range(60)))
    got = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0, 0, 0]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
