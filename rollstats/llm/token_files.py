"""Token-id files: all documents' ids in ascending doc_id order, compressed.

A token file is a Parquet file whose rows hold runs of whole documents: their
ids and lengths, and the token ids as independently coded, checksummed blocks
(see ``context_coder``). A document's position among all ids follows from its
row's offset in the file and the files' totals.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollstats.llm.context_coder import decode_ids, encode_ids
from rollstats.llm.store import read_documents, whole_text
from rollstats.session import scratch_path

END_ID = 1
RUN_IDS = 1 << 21
SLICE_CHARS = 1 << 23
_FILE = (
    "file int, offset long, doc_ids array<long>, lengths array<long>, ids binary, "
    "block_words array<int>, block_checksums array<long>"
)


def _token_ids(tokenizer: Tokenizer, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts, each with its end id, and how many each text has.

    For tokenizers that drop white space and never join words across it; then the
    ids of a text are those of its words, and each distinct word is encoded once.
    """
    spaced = pa.array(texts, pa.large_string())
    for space in "\n\t\r":
        spaced = pc.replace_substring(spaced, space, " ")
    split = pc.split_pattern(spaced, " ")
    words = split.flatten().dictionary_encode()
    encoded = [e.ids for e in tokenizer.encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)]
    known = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32)
    sizes = np.fromiter(map(len, encoded), dtype=np.int32, count=len(encoded))
    starts = np.cumsum(sizes) - sizes
    words = words.indices.to_numpy()
    counts = sizes[words]
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = known[np.repeat(starts[words] - ends[:-1], counts) + np.arange(ends[-1])]
    borders = ends[split.offsets.to_numpy()]
    return np.insert(ids, borders[1:], end_id), np.diff(borders) + 1


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Neighbouring texts of about ``SLICE_CHARS`` together; a longer one stands alone."""
    group = np.cumsum(texts.str.len().to_numpy()) // SLICE_CHARS
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write token files to a new folder.

    ``tokenizer`` is the JSON text of one that drops white space between words. doc_id is an integer; NULL ids come
    first. NULL and empty texts are their end id alone. Repeated rows are all
    written.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = Tokenizer.from_str(tokenizer)
        offset, size, doc_ids, parts = 0, 0, [], []

        def run() -> pd.DataFrame:
            ids = np.concatenate(parts)
            payload, sizes, checksums = encode_ids(ids)
            row = (TaskContext.get().partitionId(), offset, list(doc_ids), [len(p) for p in parts], payload, sizes, checksums)
            return pd.DataFrame([row], columns=["file", "offset", "doc_ids", "lengths", "ids", "block_words", "block_checksums"])

        for batch in batches:
            numbers = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            for some in _slices(batch["text"]):
                ids, lengths = _token_ids(coder, batch["text"].iloc[some].tolist(), end_id)
                for number, part in zip(numbers[some], np.split(ids, np.cumsum(lengths)[:-1])):
                    parts.append(part)
                    doc_ids.append(number)
                    size += len(part)
                    if size >= RUN_IDS:
                        yield run()
                        offset, size, doc_ids, parts = offset + size, 0, [], []
        if parts:
            yield run()

    (
        docs.select("doc_id", whole_text("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(encode, _FILE)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit)."""
    files = spark.read.schema(_FILE).parquet(path)
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.groupBy("file").agg(F.sum(tokens).alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = decode_ids(r.ids, r.block_words, r.block_checksums, int(r.lengths.sum()))
                ends = np.cumsum(r.lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in r.doc_ids], dtype="Int64"),
                    "start": r.base + r.offset + ends - r.lengths,
                    "n_tokens": r.lengths,
                    "ids": [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, r.lengths)],
                })

    return files.join(F.broadcast(starts), "file").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all stored documents as token files, and return what the files hold."""
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), tokenizer, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
