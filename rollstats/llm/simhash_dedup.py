"""Near-duplicate groups by SimHash fingerprints within a small bit distance.

Candidate search is meet-in-the-middle ball hashing. If two 64-bit fingerprints
differ in at most ``d`` bits, some point lies within half that distance of both,
so every fingerprint is emitted under all its variants within half the radius,
and fingerprints that share a variant meet in the shuffle. For an odd distance
one differing bit is left over; it falls in one of a few bit blocks, so each
block in turn is left out of the variants. Colliding pairs are then verified on
all 64 bits.

A variant shared by very many fingerprints would make a quadratic number of
pairs. Members of such a crowd are linked instead through exact points: every
fingerprint emits the full ball of the rounded-up half radius and each point
links its visitors to one fingerprint within the rounded-down half radius. By
the triangle inequality each of these links is within the distance, so the
groups are the same, and the links grow with the members, not their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rollstats.llm.components import connected_components
from rollstats.llm.store import read_documents, stored, unsigned_hex, whole_text

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 3
CROWD = 32
HASH_SEED = 42
_CHUNK = 1 << 16


def _shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    words = text.lower().split()  # bytes: lowers A-Z only, splits on ASCII white space
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    return np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=np.uint64)


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    hashes = _shingle_hashes(text, words_per_shingle)
    if not len(hashes):
        return 0
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        octets = hashes[start : start + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def _bit(i: int) -> int:
    return 1 << i if i < 63 else -(1 << 63)


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the given bits."""
    masks = {0}
    for _ in range(most):
        masks |= {m ^ _bit(b) for m in masks for b in bits if not m & _bit(b)}
    return sorted(masks)


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, block and the point under which it meets its neighbours."""
    if max_bits % 2 == 0:
        blocks = [(0, [])]
    else:
        blocks = [(i, list(range(64 * i // BLOCKS, 64 * (i + 1) // BLOCKS))) for i in range(BLOCKS)]
    parts = []
    for i, left_out in blocks:
        mask = ~sum(_bit(b) for b in left_out)
        flips = _flips([b for b in range(64) if b not in left_out], max_bits // 2)
        parts.append(
            prints.select("fingerprint", F.lit(i).cast("byte").alias("block"), F.explode(_longs(flips)).alias("flip"))
            .select("fingerprint", "block", F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("point"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    bits = list(range(64))
    near = (
        crowd.select("fingerprint", F.explode(_longs(_flips(bits, max_bits // 2))).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(F.min("fingerprint").alias("b"))
    )
    far = crowd.select(
        F.col("fingerprint").alias("a"), F.explode(_longs(_flips(bits, (max_bits + 1) // 2))).alias("flip")
    ).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"))
    return far.join(near.hint("merge"), "point").where("a <> b").select("a", "b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``max_bits``.

    ``prints`` holds distinct fingerprints. Not every close pair gets its own
    row, but the connected groups are those of all close pairs.
    """
    points = _variants(prints, max_bits)
    sharing = F.count("*").over(Window.partitionBy("point", "block"))
    members = stored(points.withColumn("members", sharing).where("members > 1"), "meetings")
    few = members.where(F.col("members") <= crowd).select("block", "point", "fingerprint")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), ["block", "point"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )
    crowded = members.where(F.col("members") > crowd).select("fingerprint").distinct()
    return pairs.unionAll(_crowd_links(crowded, max_bits))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (hex), component_id.

    Texts link when their fingerprints differ in at most ``max_bits`` bits, and
    component_id is the smallest id reachable over such links, its own included.

    A text with fewer words than a shingle is one shingle; NULL, empty and blank
    texts have fingerprint zero and link like any other. Rows with a NULL id get
    a fingerprint and their group's smallest id. Repeated rows are all returned.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint(whole_text(text_column), words_per_shingle).alias("fingerprint")),
        "fingerprints",
    )
    least = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(least.select("fingerprint"), max_bits))
    rooted = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    ids = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = rooted.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select(
        "doc_id", unsigned_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_documents(spark, tables_dir))
