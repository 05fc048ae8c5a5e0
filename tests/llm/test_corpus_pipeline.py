"""Stages judge every row by itself, also repeated rows and rows without an id. All texts are made up."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, drop_exact_copies, drop_near_copies

SCHEMA = "doc_id long, text string, lang string"


def _text(name: str, words: int = 300) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def _kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_exact_copies(spark):
    a, b, c = _text("a"), _text("b"), _text("c")
    rows = [(2, a, "x"), (2, a, "x"), (3, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (2, c, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = drop_exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert _kept(got) == _kept(spark.createDataFrame([(2, a, "x"), (None, b, "x"), (2, c, "x")], SCHEMA))


def test_near_copies(spark):
    a, b, c = _text("a"), _text("b"), _text("c")
    rows = [(None, a, "x"), (2, a, "x"), (2, a, "x"), (3, a.upper(), "x"), (None, b, "x"), (None, b.upper(), "x"), (2, c, "x")]
    got = drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [(i, t.lower()) for i, t in _kept(got)] == _kept(spark.createDataFrame([(2, a, "x"), (None, b, "x"), (2, c, "x")], SCHEMA))


def test_benchmark_leaks(spark, tmp_path):
    item = _text("q", 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item, "x"), (1, "so " + item, "x"), (1, _text("a"), "x"), (None, _text("b"), "x")]
    got = drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert _kept(got) == _kept(spark.createDataFrame(rows[2:], SCHEMA))
