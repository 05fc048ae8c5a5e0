"""Copies and edits of made-up benchmark items are found; clean documents are not."""

from __future__ import annotations

import random

from rollstats.llm.decontamination import benchmark_leaks, common_words

SCHEMA = "doc_id long, text string, item_id string, overlap string"


def subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], diagonal + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_words_match_the_textbook_recurrence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices(range(1, 7), k=rng.randint(1, 90)) for _ in range(2))
        assert common_words(a, b) == subsequence(a, b)


def test_copies_and_edits_are_found(spark):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in ("ar", "en", "ol") for c in ("t", "ma", "s", "ri")]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(rng.randint(15, 50)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(200):
        words = text(rng.randint(0, 300))
        if i % 4 == 0:
            k = rng.randrange(30)
            copy = list(items[k])
            if i % 8 == 0:
                copy[rng.randrange(len(copy) // 2)] = "edited"
                copy = [w.upper() + "," for w in copy]
            at = rng.randint(0, len(words))
            words[at:at] = copy
            expected.add((i, k))
        docs.append((i, " ".join(words), "clash", "clash"))
    docs += [(500, None, "", ""), (501, "", "", ""), (502, "one two", "", ""), (503, docs[0][1], "", ""), (503, docs[0][1], "", "")]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    got = benchmark_leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert {p for p in found if p[0] < 500} == expected
    assert sum(r.doc_id == 503 for r in got) == 2


def test_answers_must_be_there(spark):
    question = "which river crosses the old town below the northern castle wall and the mill"
    benchmark = spark.createDataFrame([(1, question, "the silver bend")], "item_id int, text string, answer string")
    docs = spark.createDataFrame([(1, question + " the silver bend"), (2, question + " nobody knows it")], "doc_id int, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, benchmark).collect()] == [1]


def test_copies_without_their_end_are_found(spark):
    items = [[f"w{k}x{i}" for i in range(40)] for k in range(5)]
    docs = [(k, " ".join(w[:32] + ["other"] * 30)) for k, w in enumerate(items)]
    rows = [(k, " ".join(w), None if k else "") for k, w in enumerate(items)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, answer string")
    for table in (benchmark, benchmark.drop("answer")):
        got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), table).collect()
        assert sorted((r.doc_id, r.item_id, r.overlap) for r in got) == [(k, k, 0.8) for k in range(5)]


def test_copies_in_another_word_order_are_found(spark):
    items = [[f"w{k}x{i}" for i in range(40)] for k in range(5)]
    swapped = [[w[i ^ 1] if i % 4 < 2 else w[i] for i in range(40)] for w in items]
    docs = spark.createDataFrame([(k, " ".join(["before"] * 7 * k + w)) for k, w in enumerate(swapped)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in benchmark_leaks(docs, benchmark).collect()) == [(k, k, 0.75) for k in range(5)]


def test_items_of_words_in_one_document_only(spark):
    items = [[f"w{k}x{i}" for i in range(20)] for k in range(20)]
    common = [(100, "the same few words stand in almost every text of this table")]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + common, "item_id long, text string")
    others = spark.range(100, 20_100).selectExpr("id AS doc_id", "concat('few words of text ', id) AS text")
    docs = others.unionAll(spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], others.schema))
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(k, k) for k in range(20)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_leaks(docs, benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_of_any_length_match_brute_force(spark):
    rng = random.Random(21)
    vocabulary = [f"word{i}" for i in range(3000)]
    items = [rng.sample(vocabulary, n) for n in (1, 2, 3, 5, 8, 12, 14, 15, 16, 40, 120)]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        copy = [w for w in items[i % len(items)] if rng.random() > (i % 5) / 10]
        at = rng.randint(0, len(words))
        docs.append(words[:at] + copy + words[at:])
    expected = set()
    for i, words in enumerate(docs):
        for k, item in enumerate(items):
            slack = len(item) // 4 + 1
            regions = (words[max(0, b - slack) : b + len(item) + slack] for b in range(-slack, len(words)))
            if max((subsequence(item, r) for r in regions), default=0) >= 0.7 * len(item):
                expected.add((i, k))
    got = benchmark_leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string"),
    )
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert len(expected) > 80 and found <= expected
    assert len(found) >= 0.95 * len(expected), sorted(expected - found)
