"""Removal of long byte strings that repeat anywhere in the corpus.

Sorting every suffix would shuffle each text a hundred times over. Instead a
sparse set of suffixes is compared. In each window of ``LENGTH`` bytes the
leading ``GRAM`` bytes with the smallest hash pick one suffix, so equal windows
always pick the same suffix at the same place. Neighbouring windows that share
a suffix form a segment. Segments are grouped by their suffix's leading bytes:

1. Of equal segments, all but the first are repeats as a whole.
2. Segments that share only the suffix's leading bytes lie at the edge of a
   repeat. Only for these are all windows compared one by one.

Repeats within one batch of documents are settled before the shuffle, so a
passage that a large share of all documents holds sends one row per batch.
Texts that meet their segments in a shuffle travel compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rollstats.llm.store import read_documents, stored, whole_text

LENGTH = 100
GRAM = 40
_PLACE_BITS = 20
_CHUNK = 1 << 19
# Columns that differ between neighbouring windows stand together, which halves the compressed shuffle.
_ROWS = "gram long, content long, first int, more int, doc_id long, repeated boolean"


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


class _Hashes:
    """Hashes of the 4, 8 and 32 bytes from each position of a text."""

    def __init__(self, data: np.ndarray):
        h = data.astype(np.uint64) + np.uint64(1)
        self.of = {}
        size = 1
        while size < 32:
            h = _mix(h[:-size], h[size:])
            size *= 2
            self.of[size] = h

    def grams(self, at: np.ndarray | slice) -> np.ndarray:
        if isinstance(at, slice):
            return _mix(self.of[32][: at.stop], self.of[8][32 : 32 + at.stop])
        return _mix(self.of[32][at], self.of[8][at + 32])

    def windows(self, at: np.ndarray) -> np.ndarray:
        h32 = self.of[32]
        return _mix(_mix(_mix(h32[at], h32[at + 32]), h32[at + 64]), self.of[4][at + 96])


def _segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each segment, its suffix's leading bytes and its content, hashed."""
    hashes = _Hashes(data)
    count = len(data) - GRAM + 1
    grams = hashes.grams(slice(0, count))
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~low) | np.arange(count, dtype=np.uint64)
    span, size = LENGTH - GRAM + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[: size - span], least[span - size :])
    places = (least & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
    last = np.append(first[1:] - 1, len(places) - 1)
    shape = ((places[first] - first) * LENGTH + last - first).astype(np.uint64)
    content = _mix(_mix(hashes.windows(first), hashes.windows(last)), shape)
    return first, last, grams[places[first]], content


def _seen_in_batch(parts: list[tuple]) -> pd.DataFrame:
    """One table of a batch's rows; repeated marks all but the first of equal ones.

    more counts the windows of a row after its first.

    Neighbouring repeated rows of a document become one row, under a hash of
    their place, so that they spread evenly over the shuffle.
    """
    columns = [np.concatenate(c) if parts else np.zeros(0) for c in (zip(*parts) if parts else [()] * 5)]
    rows = pd.DataFrame(dict(zip(["doc_id", "first", "last", "gram", "content"], columns)))
    doc_id, first, last, gram, content = (rows[c].to_numpy().astype(np.int64) for c in rows)
    order = np.lexsort([first, doc_id, content, gram])
    starts = np.ones(len(rows), dtype=bool)
    starts[1:] = (np.diff(gram[order]) != 0) | (np.diff(content[order]) != 0)
    head = order[np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))]
    repeated = np.zeros(len(rows), dtype=bool)
    repeated[order] = (doc_id[order] != doc_id[head]) | (first[order] != first[head])
    joins = np.zeros(len(rows), dtype=bool)
    joins[1:] = repeated[1:] & repeated[:-1] & (np.diff(doc_id) == 0) & (first[1:] == last[:-1] + 1)
    kept = np.flatnonzero(~joins)
    last = last[np.append(kept[1:] - 1, len(rows) - 1)] if len(kept) else last
    place = _mix(doc_id[kept].view(np.uint64), first[kept].view(np.uint64)).view(np.int64)
    return pd.DataFrame({
        "gram": np.where(repeated[kept], place, gram[kept]),
        "content": content[kept],
        "first": first[kept].astype(np.int32),
        "more": (last - first[kept]).astype(np.int32),
        "doc_id": doc_id[kept],
        "repeated": repeated[kept],
    })


def _segment_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for doc_id, text in zip(batch["doc_id"], batch["data"]):
            data = np.frombuffer(text, dtype=np.uint8)
            for start in range(0, len(data) - LENGTH + 1, _CHUNK):
                first, last, gram, content = _segments(data[start : start + _CHUNK + LENGTH - 1])
                parts.append((np.full(len(first), doc_id), first + start, last + start, gram.view(np.int64), content.view(np.int64)))
        yield _seen_in_batch(parts)


def _compressed(data: Column) -> Column:
    @pandas_udf("binary")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(zstandard.ZstdCompressor(level=1).compress)

    return of_texts(data)


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    plain = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        parts = []
        for doc_id, text, edges in zip(batch["doc_id"], batch["compressed"], batch["edges"]):
            data = np.frombuffer(plain(text), dtype=np.uint8)
            table = np.frombuffer(edges, dtype=">i8").astype(np.int64).reshape(-1, 3)
            counts = table[:, 1] - table[:, 0] + 1
            at = np.repeat(table[:, 0] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            grams = np.repeat(table[:, 2], counts)
            for start in range(0, len(data), _CHUNK):
                inside = (at >= start) & (at < start + _CHUNK)
                if inside.any():
                    hashes = _Hashes(data[start : start + _CHUNK + LENGTH])
                    content = hashes.windows(at[inside] - start).view(np.int64)
                    parts.append((np.full(len(content), doc_id), at[inside], at[inside], grams[inside], content))
        yield _seen_in_batch(parts)


def _packed(*columns: str):
    """A document's rows as one binary value of big-endian longs, in any order."""
    row = F.concat(*(F.unhex(F.lpad(F.hex(F.col(c).cast("long")), 16, "0")) for c in columns))
    return F.unhex(F.concat_ws("", F.collect_list(F.hex(row))))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, first, last: every window from first to last also starts earlier."""
    texts = docs.where("doc_id is not null").select("doc_id", whole_text("text").cast("binary").alias("data"))
    equal = Window.partitionBy("gram", "content").orderBy("doc_id", "first")
    alike = Window.partitionBy("gram")
    repeated = F.col("repeated") | (F.rank().over(equal) > 1)
    last = F.col("first") + F.col("more")
    segments = stored(
        texts.mapInPandas(_segment_rows, _ROWS)
        .repartition("gram")
        .withColumn("repeated", repeated)
        .withColumn("edge", F.min("content").over(alike) != F.max("content").over(alike))
        .where("repeated or edge")
        .select("doc_id", "first", last.alias("last"), "gram", "repeated"),
        "segments",
    )
    edges = segments.where("not repeated").groupBy("doc_id").agg(_packed("first", "last", "gram").alias("edges"))
    sent = texts.select("doc_id", _compressed(F.col("data")).alias("compressed"))
    windows = sent.join(edges, "doc_id").mapInPandas(_window_rows, _ROWS).repartition("gram").withColumn("repeated", repeated)
    return (
        segments.where("repeated")
        .select("doc_id", "first", "last")
        .unionAll(windows.where("repeated").select("doc_id", "first", last.alias("last")))
    )


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    plain = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        doc_ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
        for doc_id, data, spans in zip(doc_ids, map(plain, batch["compressed"]), batch["spans"]):
            change = np.zeros(len(data) + 1, dtype=np.int64)
            table = np.frombuffer(spans or b"", dtype=">i8").astype(np.int64).reshape(-1, 2)
            np.add.at(change, table[:, 0], 1)
            np.add.at(change, table[:, 1] + LENGTH, -1)
            removed = np.cumsum(change)[:-1] > 0
            runs = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].any())
            kept = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()
            rows.append((doc_id, len(data), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same document. Returns doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 and kept, the remaining UTF-8 bytes, which can begin or end
    within a character.

    doc_id is an integer. Repeated rows of one id with equal texts count as one
    document. Rows with a NULL id stay whole. NULL texts count as empty.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(_packed("first", "last").alias("spans"))
    return (
        docs.select("doc_id", _compressed(whole_text("text").cast("binary")).alias("compressed"))
        .join(spans, "doc_id", "left")
        .mapInPandas(
            _without_spans,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document, as sizes and a digest."""
    return remove_repeats(read_documents(spark, tables_dir)).drop("kept")
