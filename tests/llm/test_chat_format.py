"""Reply trees against a brute-force walk, and exact round trips. All chat turns are made up."""

from __future__ import annotations

import random

from rollstats.llm.chat_format import conversation_digests, format_reply_trees, read_turns, reply_paths, unescaped

TREE = "tree_id long, node_id long, parent_id long, role string, text string, score double, turn string"
CHAT = "conv_id long, turn long, role string, text string, formatted string"


def test_paths_match_a_walk_to_the_root(spark):
    rng = random.Random(7)
    rows = [(t, n, rng.randrange(n) if n else None, "user", f"{t}.{n}", rng.random(), "") for t in range(5) for n in range(60)]
    rows += [(9, 1, 2, "", "", 0.0, ""), (9, 2, 1, "", "", 0.0, ""), (9, 3, 1, "", "", 0.0, ""), (10, 5, 77, "user", "orphan", None, "")]
    parent = {(t, n): p for t, n, p, *_ in rows}
    score = {(t, n): s or 0 for t, n, _, _, _, s, _ in rows}
    expected = {}
    for t, n in parent:
        if t == 9 or (t, n) in {(a, p) for (a, _), p in parent.items()}:
            continue
        path, at = [], n
        while (t, at) in parent:
            path.append(at)
            at = parent[t, at]
        expected[t, n] = path
    messages = spark.createDataFrame(rows, TREE)
    got = {}
    for r in reply_paths(messages).collect():
        got.setdefault((r.tree_id, r.leaf), []).append((r.distance, r.node_id))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == expected
    best = {}
    for r in format_reply_trees(messages, 2).collect():
        best.setdefault(r.tree_id, {})[r.branch] = [t for _, t in read_turns(r.formatted)]
    for t in range(5):
        ranked = sorted((-sum(score[t, n] for n in p) / len(p), leaf) for (a, leaf), p in expected.items() if a == t)
        assert best[t] == {i + 1: [f"{t}.{n}" for n in reversed(expected[t, leaf])] for i, (_, leaf) in enumerate(ranked[:2])}


def test_round_trip_with_control_strings(spark):
    pieces = ["<|im_end|>", "<|im_start|>", "<\\|", "<", "|", "\\", "\n", "é", "😀", " ", "%0A", "%"]
    rng = random.Random(11)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(300)]
    rows = [(1, n, n - 1, ("assistant", "us%er\n<|im_end|>")[n % 2], t, 0.0, "") for n, t in enumerate(texts)]
    (r,) = format_reply_trees(spark.createDataFrame(rows, TREE)).collect()
    assert read_turns(r.formatted) == [(role, t) for _, _, _, role, t, *_ in rows]
    assert [unescaped(r.formatted[s.start : s.start + s.length]) for s in r.loss_spans] == texts[::2]


def test_odd_conversations(spark):
    rows = [(1, None, None, None, ""), (1, 2, "assistant", "b", ""), (1, 2, "assistant", "b", ""), (2, 0, "user", "x" * 300_000, "")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, CHAT)).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 2, 1, 0)
    assert conversation_digests(spark.createDataFrame([], CHAT)).count() == 0


def test_conversation_without_an_id(spark):
    large = 2**53 + 1
    rows = [(c, n, ("user", "assistant")[n % 2], f"{n}", "") for c in (None, large) for n in range(5)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, CHAT).coalesce(1)).collect()}
    assert set(got) == {None, large}
    assert got[None][1:] == got[large][1:] and got[None].n_turns == 5
