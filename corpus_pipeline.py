"""A training corpus from raw documents, in five stages.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table, each to
all that the one before it kept. Every stage's result is written as Parquet and
read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.llm.best_fit_packing import pack_documents
from rollstats.llm.decontamination import benchmark_leaks
from rollstats.llm.exact_dedup import exact_duplicates
from rollstats.llm.simhash_dedup import near_duplicates
from rollstats.llm.store import read_documents, stored
from rollstats.llm.toxicity import without_toxic
from rollstats.sources.tables import read_table


ROW = "_row"


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own, stored so that it never changes."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _by_id(rows: DataFrame) -> DataFrame:
    """key and text; keys are unique and sort by doc_id, NULL last."""
    return rows.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW).alias("key"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """All rows but those whose key is listed, without the keys."""
    return rows.join(dropped.distinct(), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of texts that are equal but for white space.

    Repeated rows and rows without a doc_id are copies like any other.
    """
    rows = _with_row_keys(docs)
    groups = stored(exact_duplicates(_by_id(rows), "key"), "copies")
    return _without(rows, groups.where(~F.col("kept")).select(f"doc_id.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate group."""
    rows = _with_row_keys(docs)
    groups = stored(near_duplicates(_by_id(rows), "key"), "near-copies")
    return _without(rows, groups.where(F.col(f"doc_id.{ROW}") != F.col(f"component_id.{ROW}")).select(f"doc_id.{ROW}"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that hold no benchmark item."""
    rows = _with_row_keys(docs)
    texts = rows.select(F.col(ROW).alias("doc_id"), "text")
    leaks = stored(benchmark_leaks(texts, read_table(spark, tables_dir, "benchmark")), "leaks")
    return _without(rows, leaks.select(F.col("doc_id").alias(ROW)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining texts as packed training sequences, one row per sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
