"""Toxicity scores from a character n-gram classifier with naive Bayes scaling.

A text is the set of its lower-cased 6-character windows, hashed. Each window's
weight in the linear model is scaled by its naive Bayes log-count ratio: how
much more often toxic than clean training texts contain it. Windows whose two
frequencies differ by chance alone are left out, so long clean texts don't
collect noise. The model is a few thousand numbers and is applied to every whole
text in one pass.

Training reads at most ``MAX_TRAINING`` labelled rows, the ones with the
smallest hashed id; scoring reads every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rollstats.llm.store import read_documents, stored, whole_text
from rollstats.sources.tables import read_table

BUCKETS = 1 << 20
MAX_TRAINING = 20_000
MIN_DEVIATION = 4.0
TOXIC_FROM = 0.7
STEPS = 200
LEARNING_RATE = 0.02
PENALTY = 1e-4


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def window_buckets(text: str) -> np.ndarray:
    """The hash bucket of each 6-character window of the lower-cased text, with repeats."""
    padded = f" {text.lower()} ".encode("utf-32-le", "replace")
    chars = np.frombuffer(padded, dtype="<u4").astype(np.uint64)
    if len(chars) < 6:
        return np.zeros(0, dtype=np.int64)
    pairs = _mix(chars[:-1], chars[1:])
    windows = _mix(_mix(pairs[:-4], pairs[2:-2]), pairs[4:])
    return (windows & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets the model knows, their log-count ratios and weights, and a bias."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str], float]:
        ratio = np.zeros(BUCKETS, dtype=np.float32)
        ratio[self.buckets] = self.ratios
        weight = np.zeros(BUCKETS, dtype=np.float32)
        weight[self.buckets] = self.weights

        def score(text: str) -> float:
            found = window_buckets(text)
            found = np.unique(found[ratio[found] != 0])
            length = max(1.0, float(np.sqrt(np.square(ratio[found]).sum())))
            z = float((ratio[found] * weight[found]).sum()) / length + self.bias
            return 1.0 / (1.0 + float(np.exp(-np.clip(z, -50, 50))))

        return score


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic), np.unique(window_buckets(text))] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def _fit(rows: np.ndarray, columns: np.ndarray, ratios: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam steps over the scaled, length-normalised features."""
    values = ratios[columns]
    length = np.sqrt(np.maximum(1.0, np.bincount(rows, values**2, len(toxic))))
    values = values / length[rows]
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights = np.zeros(len(ratios) + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, values * weights[columns], len(toxic)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic) * share
        slope = np.append(np.bincount(columns, values * error[rows], len(ratios)) + PENALTY * weights[:-1], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> ToxicityModel:
    """Fit the classifier on the texts of ``docs`` that ``labels`` marks (doc_id, toxic 0 or 1).

    Labels that are NULL, or whose document is missing, are not used. Without a
    label of either kind, or without any telling window, every text gets score 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_training)
    )
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "training-texts")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), -50.0)
    if not clean or not toxic:
        return nothing
    pooled = F.col("toxic") + F.col("clean")
    spread = F.sqrt(pooled * (clean + toxic - pooled) * (1 / toxic + 1 / clean)) / (clean + toxic)
    telling = (
        sample.mapInPandas(_bucket_counts, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.abs(F.col("toxic") / toxic - F.col("clean") / clean) > MIN_DEVIATION * spread)
        .toPandas()
        .sort_values("bucket")
    )
    if telling.empty:
        return nothing
    buckets = telling["bucket"].to_numpy()
    ratios = np.log((telling["toxic"].to_numpy() + 1) / (toxic + 2)) - np.log((telling["clean"].to_numpy() + 1) / (clean + 2))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(buckets, window_buckets(t))).astype("<i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"found": found, "toxic": batch["toxic"]})

    examples = sample.mapInPandas(present, "found binary, toxic int").toPandas()
    columns = [np.frombuffer(f, dtype="<i4") for f in examples["found"]]
    rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    weights, bias = _fit(rows, np.concatenate(columns), ratios, examples["toxic"].to_numpy())
    return ToxicityModel(buckets, ratios, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 per whole text; NULL and empty texts get the model's base score."""

    @pandas_udf("double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return of_texts(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from ``TOXIC_FROM``).

    Labels of held-out documents are never read. Repeated rows get equal scores.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document's toxicity score."""
    return score_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with their columns unchanged."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)
