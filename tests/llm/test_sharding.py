"""Shards hold every row once, nearly equal bytes, and gapless slots."""

from __future__ import annotations

import random
import zlib

import pytest

from rollstats.llm.sharding import shard_by_size

SCHEMA = "doc_id long, text string, size string, shard string, range string"


@pytest.mark.parametrize("hot", [0, 1500])
def test_sizes_are_nearly_equal(spark, hot):
    rng = random.Random(hot)
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(3000)] + ["the same text again and again"] * hot
    rows = [(i, t, "", "", "") for i, t in enumerate(texts)]
    got = shard_by_size(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    sizes, slots = {}, {}
    for r in got:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) <= 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_stay_together(spark):
    rows = [(i, f"text {i // 3} " * 20, "", "", "") for i in range(9000)]
    shards = {}
    for r in shard_by_size(spark.createDataFrame(rows, SCHEMA)).collect():
        shards.setdefault(r.doc_id // 3, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_odd_rows(spark):
    rows = [(1, None, "", "", ""), (1, None, "", "", ""), (None, "", "", "", ""), (3, "x" * 1_000_000, "", "", "")]
    got = shard_by_size(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4
    assert shard_by_size(spark.createDataFrame([], SCHEMA)).count() == 0
