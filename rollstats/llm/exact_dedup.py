"""Exact duplicate removal by sorting document contents.

Texts are compared after deleting all ASCII white space. Sampled splitters
(``repartitionByRange``) deal the normalised contents over ranges, Spark's
external sort places equal contents next to each other, and the window over
them compares neighbours in full. The splitters hold a short prefix and a hash
of each text instead of the text itself, so sampling stays small however long
the documents are.

A group of copies can hold a large share of all rows. Each group is therefore
sorted in up to ``SLICES`` slices, and the slices' winners are combined by
content digest, one small row per slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstats.llm.store import read_documents, stored, whole_text

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 16
SLICES = 64


def without_white_space(text: Column) -> Column:
    """The text with every character of ``[\\x20\\x09-\\x0D]`` deleted."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), ASCII_WHITE_SPACE, text)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Of equal texts the row with the most code points stays, then the one with
    the smallest id. Returns doc_id, keep_id, group_size, kept, text_sha256.

    NULL texts count as empty, and all empty texts are one group. A NULL id
    sorts last. A repeated row (same id and text) counts in group_size, and only
    one of the repeats has kept = true. Other columns of the input are not read.
    """
    text = whole_text(text_column)
    rows = (
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.char_length(text).alias("chars"),
            without_white_space(text).alias("content"),
        )
        .withColumn("prefix", F.substring("content", 1, PREFIX_CHARS))
        .withColumn("content_hash", F.xxhash64("content"))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "chars"), F.lit(SLICES)).cast("int"))
    )
    ranged = rows.repartitionByRange("prefix", "content_hash", "slice")
    equal = Window.partitionBy("prefix", "content_hash", "slice", "content")
    best_first = equal.orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last())
    sliced = stored(
        ranged.withColumn("place", F.row_number().over(best_first))
        .withColumn("slice_rows", F.count("*").over(equal))
        .select("doc_id", "chars", "slice", "place", "slice_rows", F.sha2("content", 256).alias("text_sha256")),
        "content-sort",
    )
    group = Window.partitionBy("text_sha256")
    winners = (
        sliced.where("place = 1")
        .withColumn("rank", F.row_number().over(group.orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last())))
        .select(
            "text_sha256",
            "slice",
            (F.col("rank") == 1).alias("wins"),
            F.max(F.when(F.col("rank") == 1, F.col("doc_id"))).over(group).alias("keep_id"),
            F.sum("slice_rows").over(group).alias("group_size"),
        )
    )
    return sliced.join(winners, ["text_sha256", "slice"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("wins") & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the copy that stands for its group of equal texts."""
    return exact_duplicates(read_documents(spark, tables_dir))
