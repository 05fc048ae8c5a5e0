"""Sharding of documents into ranges of nearly equal size.

The sort key is a hash of the text, so equal texts stay neighbours. A sample of
keys, drawn with a chance in proportion to each document's size, gives quantile
boundaries that cut the key space into many fine ranges. The ranges' exact sizes
are then summed, and consecutive ranges form a shard. A range that holds far
more than its share, such as one text copied many times, is subdivided by
document id first, so no range is too large for a task or for a shard's balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstats.llm.store import read_documents, stored

RANGES = 1024
COARSE = 32
SAMPLED_KEYS = 100_000
PART_ROWS = 200_000
_SAMPLE_SCALE = 1 << 30


def _boundaries(rows: DataFrame, total: int) -> list[float]:
    """Quantiles of the keys, weighted by size, from a sample of bounded expected length."""
    expected = F.col("size") * F.lit(SAMPLED_KEYS / max(1, total))
    chance = F.pmod(F.xxhash64("doc_id", "key"), F.lit(_SAMPLE_SCALE)) / _SAMPLE_SCALE
    points = F.array(*(F.lit(i / RANGES) for i in range(1, RANGES)))
    weight = F.greatest(F.lit(1), F.round(expected)).cast("long")
    return rows.where(chance < expected).agg(F.percentile("key", points, weight)).first()[0] or [0.0] * (RANGES - 1)


def _range_of(key: Column, boundaries: list[float]) -> Column:
    """How many boundaries lie below the key, looked up in two steps."""
    step = RANGES // COARSE
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b < key))
    array = lambda values: F.from_json(F.lit(str(values)), "array<double>")
    coarse = below(array(boundaries[step - 1 :: step]))
    fine = F.slice(array(boundaries), coarse * step + 1, F.lit(step - 1))
    return coarse * step + below(fine)


def shard_by_size(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    size is the text's UTF-8 bytes plus one. The shards' sizes are nearly equal
    (law ``bytes``); slots number a shard's rows from 0 without gaps. Equal
    texts share a shard unless the group is larger than a fine range.
    grown_shard is NULL: this law moves rows when the number of shards changes.

    A NULL text counts as empty. Repeated rows and NULL ids get slots like any
    other row. With fewer rows than shards, some shards are empty.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(content), 12).cast("double").alias("key"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    placed = stored(rows.withColumn("range", _range_of(F.col("key"), _boundaries(rows, total))), "ranges")
    overfull = F.col("range_size") > 2 * total / RANGES
    ranges = (
        placed.groupBy("range")
        .agg(F.sum("size").alias("range_size"), F.count("*").alias("rows"))
        .withColumn("subdivided", overfull)
        .withColumn(
            "parts",
            F.greatest(
                F.when(overfull, F.ceil(F.col("range_size") * RANGES / F.lit(max(1, total)))).otherwise(F.lit(1)),
                F.ceil(F.col("rows") / PART_ROWS),
            ),
        )
        .select("range", "parts", "subdivided", "range_size")
    )
    parted = placed.join(F.broadcast(ranges), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.col("parts"))
    )
    sizes = stored(
        parted.groupBy("range", "part", "subdivided", "range_size").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows")),
        "parts",
    )
    in_range = Window.partitionBy("range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_range = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)).alias("start"))
    middle = F.when(
        F.col("subdivided"), F.coalesce(F.sum("part_size").over(in_range), F.lit(0)) + F.col("part_size") / 2
    ).otherwise(F.col("range_size") / 2)
    sharded = sizes.join(F.broadcast(starts), "range").withColumn(
        "shard", F.least(F.floor((F.col("start") + middle) * shards / F.lit(max(1, total))), F.lit(shards - 1)).cast("int")
    )
    whole = sharded.groupBy("shard", "range").agg(F.sum("part_rows").alias("range_rows"))
    before_range = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before_part = Window.partitionBy("shard", "range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slots = sharded.join(
        whole.select("shard", "range", F.coalesce(F.sum("range_rows").over(before_range), F.lit(0)).alias("range_slot")),
        ["shard", "range"],
    ).select(
        "range", "part", "shard", (F.col("range_slot") + F.coalesce(F.sum("part_rows").over(before_part), F.lit(0))).alias("first_slot")
    )
    in_part = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32", "size")
    return (
        parted.withColumn("place", F.row_number().over(in_part))
        .join(slots, ["range", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def shards_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents in eight shards of nearly equal size."""
    return shard_by_size(read_documents(spark, tables_dir))
