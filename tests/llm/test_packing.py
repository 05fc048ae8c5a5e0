"""Packed sequences rebuild every text, fit their length, and waste little."""

from __future__ import annotations

import random

from rollstats.llm.best_fit_packing import SEPARATOR, pack_documents, pack_lengths

SCHEMA = "doc_id long, text string, text2 string, capacity int"


def test_pack_lengths_places_each_piece_once():
    rng = random.Random(4)
    for _ in range(50):
        lengths = [rng.randint(1, 100) for _ in range(rng.randint(0, 200))]
        bins = pack_lengths(lengths, (25, 50, 100), 2)
        assert sorted(i for _, b in bins for i in b) == list(range(len(lengths)))
        for capacity, members in bins:
            used = sum(lengths[i] for i in members)
            assert capacity == min(c for c in (25, 50, 100) if c >= used)
        assert sum(c for c, _ in bins) <= sum(c for c, _ in pack_lengths(lengths, (100,)))


def test_several_lengths_beat_one():
    lengths = [60] * 10 + [30] * 3
    assert sum(c for c, _ in pack_lengths(lengths, (32, 64, 100))) < sum(c for c, _ in pack_lengths(lengths, (100,)))


def test_texts_are_rebuilt_from_their_pieces(spark):
    rng = random.Random(6)
    texts = [(i, "".join(rng.choices("abé \n😀", k=rng.choice([0, 1, 50, 900, 5000]))), "x", 1) for i in range(200)]
    odd = [(200, None, "x", 1), (201, "", "x", 1), (None, "no id", "x", 1)]
    got = pack_documents(spark.createDataFrame(texts + odd, SCHEMA), (256, 1024), block_chars=100_000).collect()
    pieces = {}
    for r in got:
        assert len(r.text) == r.used <= r.capacity and r.capacity in (256, 1024)
        at = 0
        for doc_id, start, length in zip(r.doc_ids, r.starts, r.lengths):
            pieces.setdefault(doc_id, []).append((start, r.text[at : at + length]))
            at += length + 1
            assert r.text[at - 1] == SEPARATOR
    rebuilt = {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()}
    assert rebuilt == {i: t or "" for i, t, _, _ in texts + odd}


def test_repeated_rows_and_empty_table(spark):
    got = pack_documents(spark.createDataFrame([(1, "same", "", 1)] * 3, SCHEMA)).collect()
    assert [r.doc_ids for r in got] == [[1, 1, 1]]
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
