"""Phrase counts equal a search in the words themselves, and held-out texts are told apart."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from rollstats.llm.language_id import SuffixAutomaton, language_of_documents, predict, train
from tests.conftest import data_root


def _phrases(known: list[str], word: str) -> int:
    count = 0
    while word:
        length = max((n for n in range(1, len(word) + 1) if any(word[:n] in k for k in known)), default=1)
        word, count = word[length:], count + 1
    return count


def test_longest_known_pieces():
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 12)))
    for letters in ("ab", "abcdeé"):
        known = [word(letters) for _ in range(30)]
        asked = [word(letters + "xß😀") for _ in range(300)]
        assert SuffixAutomaton(known).phrases(asked).tolist() == [_phrases(known, w) for w in asked]


# Made up: two languages of a few words each.
LABELLED = [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "de"), ("ohne sprache", None), ("", "fr")]


def test_odd_texts(spark):
    models = train(spark.createDataFrame(LABELLED * 3, "text string, lang string"))
    assert sorted(models) == ["de", "en"]
    texts = ["The Garden", "und haus", None, "", "12 - 34!", "жжж", "house " * 50_000, "the" * 40_000, "The Garden"]
    docs = spark.createDataFrame([(i, t, "clash", 2.0) for i, t in enumerate(texts)], "doc_id int, text string, lang_pred string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, models).collect()}
    assert got.pop(5)[0] in models  # letters that neither language has
    assert [lang for lang, _ in got.values()] == ["en", "de", "und", "und", "und", "en", "en", "en"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[0] == got[8]
    assert predict(docs.limit(0), models).count() == 0
    assert {r.lang_pred for r in predict(docs, train(spark.createDataFrame([], "text string, lang string"))).collect()} == {"und"}


def test_held_out_accuracy(spark):
    tables = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = language_of_documents(spark, tables).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
