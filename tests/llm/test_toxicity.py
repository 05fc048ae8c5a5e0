"""The toxicity classifier's held-out accuracy on made-up labelled texts, and odd rows."""

from __future__ import annotations

import random
import zlib

from rollstats.llm.toxicity import score_documents, without_toxic

SCHEMA = "doc_id long, text string, score string, toxic string"


def corpus(spark, n=900):
    """Made-up texts: a third hold invented insults, the rest only plain words."""
    rng = random.Random(1)
    plain = [f"{a}{b}" for a in ("mor", "tel", "sun", "riv", "gar") for b in ("ning", "low", "der", "ban", "lit")]
    rows, labels = [], []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=rng.randint(5, 80))
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Snorkface", "blatherwit", "GRUMBLEHEAD"])
        rows.append((i, " ".join(words), "clash", "clash"))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    got = score_documents(docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    tested = [r for r in got if r.held_out]
    assert sum(r.predicted == r.toxic for r in tested) >= 0.97 * len(tested)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(1 - r.predicted for r in got)


def test_held_out_labels_do_not_change_scores(spark):
    docs, labels = corpus(spark, 300)
    flipped = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - toxic, toxic) toxic")
    assert sorted(score_documents(docs, labels).collect()) == sorted(score_documents(docs, flipped).collect())


def test_odd_rows(spark):
    docs, labels = corpus(spark, 300)
    odd = spark.createDataFrame([(None, None, None, None), (1000, "", "", ""), (1001, "word " * 100_000, "", ""), (1001, "x", "", "")], SCHEMA)
    got = score_documents(docs.union(odd), labels.union(spark.createDataFrame([(None, 1), (5, None)], labels.schema))).collect()
    assert len(got) == 304 and all(r.predicted == 0 for r in got if r.doc_id is None or r.doc_id >= 1000)
    assert all(0 <= r.score < 1e-9 for r in score_documents(docs, labels.limit(0)).collect())
    assert score_documents(docs.limit(0), labels).count() == 0
