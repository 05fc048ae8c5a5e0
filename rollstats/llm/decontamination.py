"""Documents that leak benchmark items, found by latent semantic retrieval.

Benchmark items are cut into overlapping passages at every word offset and
documents into passages at every fourth word, so each copy of an item holds a
document passage that lines up with a benchmark passage. Both sides become
TF-IDF vectors over the benchmark's words, projected by a randomised SVD of the
documents' passages. Document passages with a high cosine to a benchmark passage
are candidates; passages around which too few of every item's rare words stand,
in any order, can't belong to a leak and are skipped before. A candidate leaks the item if the longest common subsequence of words covers most of the
item, and enough of its answer if it has one, so that edits, dropped words and other
punctuation don't hide a copy.

Items shorter than a passage and its step have shorter ones of their own. Documents
are stored once as numbers of the benchmark's words, and searched for ``BLOCK_ITEMS``
items at a time, so the index that a task holds doesn't grow with the benchmark.
Document frequencies and the projection are taken from all documents, so that
words which only one of them holds have their place in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.llm.store import read_documents, stored, whole_text
from rollstats.sources.tables import read_table

PASSAGE_WORDS = 12
STRIDE = 4
DIMENSIONS = 64
MIN_COSINE = 0.85
MIN_OVERLAP = 0.7
MIN_ANSWER = 0.5
BLOCK_ITEMS = 2_000
_WORD = re.compile(r"\w+")
_COSINE_ROWS = 4_096
_LEAST_NORM = 1e-18


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_words(item: list[int], found: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per item word."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for w in found:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


class _Items:
    """One block of benchmark items as word numbers, with the passages of each length."""

    def __init__(self, rows: list[tuple[object, list[str], list[str]]], number: dict[str, int]):
        self.ids = [i for i, _, _ in rows]
        self.words = [[number[w] for w in t] for _, t, _ in rows]
        self.distinct = [set(w) for w in self.words]
        self.answers = [[number[w] for w in a] for _, _, a in rows]
        self.strides = [max(1, min(STRIDE, len(w) // 4)) for w in self.words]
        self.starts: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k, (words, stride) in enumerate(zip(self.words, self.strides)):
            passage = min(PASSAGE_WORDS, len(words) - stride + 1)
            self.starts.setdefault((passage, stride), []).extend((k, s) for s in range(len(words) - passage + 1))

    def slack(self, item: int) -> int:
        """Words before and after an item's place that its copy may reach into."""
        return len(self.words[item]) // 4 + self.strides[item]

    def index(self, projection: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """The unit vectors of all passages, by passage length and stride."""
        return {
            (size, stride): _unit(np.stack([projection[self.words[k][s : s + size]].sum(axis=0) for k, s in starts]))
            for (size, stride), starts in self.starts.items()
        }


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), _LEAST_NORM)


class _RareWords:
    """Finds the passages of a document that can belong to a leak.

    A leak holds most of an item's words, so of the item's rarest words all but
    the share that may be missing stand in the leak's region.
    """

    def __init__(self, items: _Items, in_documents: np.ndarray):
        lengths = np.array([len(w) for w in items.words])
        wanted = np.ceil(MIN_OVERLAP * lengths - 1e-9).astype(np.int64)
        self.least = np.maximum(1, wanted // 4)
        slack = np.array([items.slack(k) for k in range(len(lengths))])
        self.reach = lengths + slack
        self.region = lengths + 2 * slack
        rare = [
            (word, k)
            for k, words in enumerate(items.words)
            for word in set(sorted(words, key=in_documents.__getitem__)[: lengths[k] - wanted[k] + self.least[k]])
        ]
        words, self.items = np.array(sorted(rare)).T
        self.count = np.bincount(words, minlength=len(in_documents))
        self.first = np.cumsum(self.count) - self.count

    def near(self, numbers: np.ndarray) -> np.ndarray:
        """Whether a passage that starts at each word can belong to a leak."""
        at = np.flatnonzero(self.count[numbers])
        count = self.count[numbers[at]]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item = self.items[np.repeat(self.first[numbers[at]], count) + nth]
        order = np.argsort(item, kind="stable")
        item, place = item[order], np.repeat(at, count)[order]
        last = np.arange(len(item)) + self.least[item] - 1
        begins = np.flatnonzero(last < len(item))
        last = last[begins]
        close = (item[last] == item[begins]) & (place[last] - place[begins] < self.region[item[begins]])
        begins, last = begins[close], last[close]
        reach = self.reach[item[begins]]
        edges = np.zeros(len(numbers) + 1, dtype=np.int64)
        np.add.at(edges, np.maximum(0, place[last] - reach), 1)
        np.add.at(edges, np.minimum(len(numbers), place[begins] + reach + 1), -1)
        return np.cumsum(edges[:-1]) > 0


def _candidates(
    items: _Items, rare: _RareWords, projection: np.ndarray, index: dict[tuple[int, int], np.ndarray], numbers: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Items, and where each would begin, by passages of the document that are close to one of the item's."""
    near = rare.near(numbers)
    for (size, stride), vectors in index.items():
        starts = np.arange(0, max(0, len(numbers) - size) + 1, stride)
        starts = starts[near[starts]]
        for first in range(0, len(starts), _COSINE_ROWS):
            some = starts[first : first + _COSINE_ROWS]
            at = np.minimum(some[:, None] + np.arange(size), len(numbers) - 1)
            cosines = _unit(projection[numbers[at]].sum(axis=1)) @ vectors.T
            for row, column in zip(*np.nonzero(cosines >= MIN_COSINE)):
                item, offset = items.starts[size, stride][column]
                yield item, int(some[row]) - offset


def _leaks(
    items: _Items, rare: _RareWords, projection: np.ndarray, index: dict[tuple[int, int], np.ndarray], numbers: np.ndarray
) -> dict[int, float]:
    """Items that a document leaks, with the share of the item's words found."""
    found: dict[int, float] = {}
    seen = set()
    for item, begin in _candidates(items, rare, projection, index, numbers):
        if (item, begin // items.strides[item]) in seen:
            continue
        seen.add((item, begin // items.strides[item]))
        words = items.words[item]
        slack = items.slack(item)
        region = numbers[max(0, begin - slack) : begin + len(words) + slack].tolist()
        if len(items.distinct[item].difference(region)) > (1 - MIN_OVERLAP) * len(words):
            continue  # too many of the item's words are missing for any subsequence
        share = common_words(words, region) / len(words)
        answer = items.answers[item]
        if share >= MIN_OVERLAP and common_words(answer, region) >= MIN_ANSWER * len(answer):
            found[item] = max(share, found.get(item, 0.0))
    return found


def _in_documents(numbered: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each word."""

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for numbers in batch["numbers"]:
                seen += np.bincount(np.frombuffer(numbers, "<u4"), minlength=size) > 0
        yield pd.DataFrame({"word": np.arange(size), "documents": seen})

    counted = numbered.mapInPandas(frequencies, "word int, documents long").groupBy("word").agg(F.sum("documents").alias("n"))
    in_documents = np.zeros(size)
    for word, n in counted.collect():
        in_documents[word] = n
    return in_documents


def _projection(numbered: DataFrame, documents: int, in_documents: np.ndarray) -> np.ndarray:
    """TF-IDF weights times the leading right singular vectors, one row per word."""
    size = len(in_documents)
    weight = np.log((2 + documents) / (1 + in_documents))
    weight[0] = 0
    dimensions = min(DIMENSIONS, size)
    noise = (np.random.default_rng(0).standard_normal((size, dimensions)) * weight[:, None]).astype(np.float32)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, dimensions))
        for batch in batches:
            for cell in batch["numbers"]:
                numbers = np.frombuffer(cell, "<u4")
                at = np.flatnonzero(numbers)
                if len(at):
                    opens = np.diff(at // PASSAGE_WORDS, prepend=-1) > 0
                    passages = np.add.reduceat(noise[numbers[at]], np.flatnonzero(opens))
                    order = np.argsort(numbers[at], kind="stable")
                    words, first = np.unique(numbers[at][order], return_index=True)
                    total[words] += np.add.reduceat(passages[(np.cumsum(opens) - 1)[order]], first)
        yield pd.DataFrame({"word": np.arange(size), "total": list(total)})

    sums = [F.sum(F.col("total")[i]).alias(f"d{i}") for i in range(dimensions)]
    sketched = np.zeros((size, dimensions))
    for row in numbered.mapInPandas(sketch, "word int, total array<double>").groupBy("word").agg(*sums).collect():
        sketched[row[0]] = row[1:]
    basis, _ = np.linalg.qr(sketched * weight[:, None])
    return (basis * weight[:, None]).astype(np.float32)


def _numbered(docs: DataFrame, number: dict[str, int]) -> DataFrame:
    """Documents as the numbers of their words; 0 stands for any word that no item has."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = number.get
        for batch in batches:
            numbers = [np.fromiter((get(w, 0) for w in words_of(t)), dtype="<u4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "numbers": numbers})

    return stored(docs.mapInPandas(convert, f"doc_id {dict(docs.dtypes)['doc_id']}, numbers binary"), "numbered-texts")


def _search(numbered: DataFrame, items: _Items, in_documents: np.ndarray, projection: np.ndarray, item_type: str) -> DataFrame:
    rare = _RareWords(items, in_documents)
    index = items.index(projection)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, items.ids[k], share)
                for doc_id, cell in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["numbers"])
                if len(cell)
                for k, share in _leaks(items, rare, projection, index, np.frombuffer(cell, "<u4")).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap"])

    return numbered.mapInPandas(search, f"doc_id {dict(numbered.dtypes)['doc_id']}, item_id {item_type}, overlap double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it leaks: doc_id, item_id, overlap.

    overlap is the share of the item's words found in order in the document. If
    the benchmark has an ``answer`` column, at least half of the answer's words
    must be there too; for items without an answer the overlap alone decides.

    Items and documents without words leak nothing. Repeated documents are each
    reported; repeated items too, under their own ids. Other columns are not read.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = stored(benchmark.select("item_id", "text", answer.alias("answer")), "benchmark-items")
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    id_types = dict(texts.dtypes)["doc_id"], dict(asked.dtypes)["item_id"]
    rows = [(i, words_of(t), words_of(a)) for i, t, a in asked.toLocalIterator()]
    rows = [row for row in rows if row[1]]
    if not rows:
        return texts.sparkSession.createDataFrame([], f"doc_id {id_types[0]}, item_id {id_types[1]}, overlap double")
    number = {w: n for n, w in enumerate(sorted({w for _, t, a in rows for w in t + a}), start=1)}
    numbered = _numbered(texts, number)
    in_documents = _in_documents(numbered, len(number) + 1)
    projection = _projection(numbered, numbered.count(), in_documents)
    blocks = (_Items(rows[k : k + BLOCK_ITEMS], number) for k in range(0, len(rows), BLOCK_ITEMS))
    return reduce(DataFrame.unionAll, (_search(numbered, items, in_documents, projection, id_types[1]) for items in blocks))


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that leak benchmark items, and which."""
    return benchmark_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
