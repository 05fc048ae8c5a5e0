"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt out in blocks of a bounded number of characters. Within a
block the longest unplaced piece opens a sequence, which is then filled by best
fit: always the longest piece that still fits. The fill is tried for every
permitted length, and the sequence opens at the length with the least cost per
packed character. At the end each sequence is cut to the smallest permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.llm.store import read_documents, whole_text

CAPACITIES = (2048, 4096, 8192, 16384)
OPENING_COST = 32
BLOCK_CHARS = 32_000_000
SEPARATOR = "\x1e"
_OUT_ROWS = 500


def _fill(lengths: list[int], room: int) -> list[int]:
    """Indexes into the ascending lengths, always the longest that still fits."""
    taken, end = [], len(lengths)
    while room > 0 and (at := bisect_right(lengths, room, 0, end) - 1) >= 0:
        taken.append(at)
        room -= lengths[at]
        end = at
    return taken


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int], opening_cost: int = OPENING_COST) -> list[tuple[int, list[int]]]:
    """(capacity, indexes of the pieces) per sequence; every piece lies in exactly one.

    No length may exceed the largest capacity. Ties go to the smaller capacity.
    """
    sizes = sorted(set(capacities))
    order = sorted(range(len(lengths)), key=lambda i: (lengths[i], -i))
    left = [lengths[i] for i in order]
    bins = []
    while left:
        length, piece = left.pop(), order.pop()
        best = None
        for size in (s for s in sizes if s >= length):
            taken = _fill(left, size - length)
            used = length + sum(left[i] for i in taken)
            cost = (min(s for s in sizes if s >= used) + opening_cost) / max(1, used)
            if best is None or cost < best[0]:
                best = cost, used, taken
        _, used, taken = best
        bins.append((min(s for s in sizes if s >= used), [piece, *(order[i] for i in taken)]))
        for i in taken:
            del left[i], order[i]
    return bins


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Whole texts packed into sequences: one row per sequence.

    sequence_id, capacity, used, text, and per piece doc_ids, starts (offset in
    the document) and lengths, all in code points. A piece ends with a separator
    that counts as one character; texts longer than the largest capacity are cut
    into several pieces and nothing is dropped.

    NULL and empty texts are pieces of the separator alone. Repeated rows and
    rows with a NULL doc_id are packed like any other. No document gives no row.
    """
    most = max(capacities)
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    chars = texts.agg(F.sum(F.char_length("text") + 1)).first()[0] or 0
    id_type = dict(texts.dtypes)["doc_id"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = [
            (doc_id, start, text[start : start + most - 1])
            for batch in batches
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"])
            for start in range(0, max(1, len(text)), most - 1)
        ]
        bins = pack_lengths([len(p[2]) + 1 for p in pieces], capacities)
        for first in range(0, len(bins), _OUT_ROWS):
            rows = []
            for capacity, members in bins[first : first + _OUT_ROWS]:
                inside = [pieces[i] for i in members]
                text = "".join(t + SEPARATOR for _, _, t in inside)
                rows.append((capacity, len(text), [p[0] for p in inside], [p[1] for p in inside], [len(p[2]) for p in inside], text))
            yield pd.DataFrame(rows, columns=["capacity", "used", "doc_ids", "starts", "lengths", "text"])

    return (
        texts.repartition(-(-chars // block_chars) or 1)
        .mapInPandas(pack, f"capacity int, used int, doc_ids array<{id_type}>, starts array<int>, lengths array<int>, text string")
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents as packed training sequences."""
    return pack_documents(read_documents(spark, tables_dir))
