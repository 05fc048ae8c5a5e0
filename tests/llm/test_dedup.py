"""Exact and near-duplicate groups against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from rollstats.llm.components import connected_components
from rollstats.llm.exact_dedup import exact_duplicates
from rollstats.llm.simhash_dedup import _bit, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, content string, slice int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 9) for i, t in texts], SCHEMA)


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return {n: find(n) for n in nodes}


def test_exact_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [(i, rng.choice(["a b", "ab", " a\tb\n", "a b", None, "", " \x0b\x0c\r", "x" * 50_000, "é é", "éé"])) for i in range(300)]
    strip = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in texts:
        groups.setdefault(strip(t), []).append((-len(t or ""), i))
    expected = {
        (i, min(groups[strip(t)])[1], len(groups[strip(t)]), min(groups[strip(t)])[1] == i, hashlib.sha256(strip(t).encode()).hexdigest())
        for i, t in texts
    }
    got = exact_duplicates(table(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {tuple(r) for r in got} == expected


def test_exact_duplicates_of_repeated_rows_and_empty_table(spark):
    got = exact_duplicates(table(spark, [(1, "a"), (1, "a"), (None, "a")])).collect()
    assert [r.kept for r in got].count(True) == 1
    assert {(r.keep_id, r.group_size) for r in got} == {(1, 3)}
    assert exact_duplicates(table(spark, [])).count() == 0


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}É" for i in range(400)]
    texts = [None, "", "  \n", "one", "One two", "ONE two"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=300)
        texts.append(" ".join(words))
        for _ in range(5):
            copy = list(words)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, start=10))
    prints = {i: simhash_by_hand(t) for i, t in rows}
    expected = groups_of([i for i, _ in rows], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(rows) - 10


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    got = near_duplicates(table(spark, [(4, "a b c d"), (4, "a b c d"), (None, "a b c d")])).collect()
    assert [r.component_id for r in got] == [4, 4, 4]


def test_crowded_points_keep_the_same_groups(spark):
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 5, 7]))) for _ in range(60)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = groups_of(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for crowd in (2, 1000):
        links = connected_components(fingerprint_links(df, 3, crowd)).collect()
        got = {p: p for p in signed} | {r.node: r.component for r in links}
        assert got == expected, crowd


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain.union(spark.sql("select 500L, 500L"))).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(1, 201)}
    assert _bit(63) == -(2**63)
