"""Spelling variants: words one edit away from a much more frequent word.

One inserted or deleted letter moves a word's letter counts by a squared distance
of 1, a replaced letter by 2. So the squared distances between letter-count
vectors, which come from their Gram matrix (one NumPy product), tell which words of
equal or adjacent lengths can be near each other; those pairs are then compared
letter by letter.

A Gram matrix over all words would grow with their square, so words are first
blocked. The alphabet is dealt into four groups of letters. One edit changes the
counts of at most two groups, so near words have the same counts in two groups at
least: every word goes to the six blocks of its counts in two groups, and a pair
is taken in the first block that it shares. This loses no pair. Blocks of more
than ``BLOCK_WORDS`` words are cut into parts, and each pair of parts is a block of
its own, so that no task ever holds more than two parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstats.llm.store import stored

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
_A_TO_Z = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
COUNTED_WORDS = 1 << 18
BLOCK_WORDS = 4096
TILE = 128

# Common letters are spread over the groups, so that words differ in each of them.
_COMMON = ("eshgb", "nlrcf", "auodm", "itpwv")
_ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_INDEX = np.zeros(256, dtype=np.int64)
_INDEX[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_GROUP = np.array([next((g for g, common in enumerate(_COMMON) if c in common), ord(c) % 4) for c in _ALPHABET])
_HALVES = list(combinations(range(4), 2))
_BLOCK = ["half", "counts", "low", "high"]


def lower_case(word: str) -> str:
    """The word with A-Z in lower case, and no other letter."""
    return word if word.islower() else word.translate(_A_TO_Z)


def word_counts(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """How often each word occurs in the ``text`` column: word, n.

    Words are maximal runs of the Latin-1 letters; only A-Z are lower-cased.
    """

    def rows(counts: Counter) -> pd.DataFrame:
        words = [(lower_case(word), n) for word, n in counts.items() if len(word) >= min_length]
        return pd.DataFrame(words, columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORDS.findall(text))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    texts = docs.select("text").where(F.col("text").isNotNull())
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Letters:
    """The letters of a list of words, one after another, and each word's letter counts."""

    def __init__(self, words: pd.Series):
        self.codes = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        at = np.repeat(np.arange(len(words)) * len(_ALPHABET), self.lengths) + _INDEX[self.codes]
        counts = np.bincount(at, minlength=len(words) * len(_ALPHABET)).reshape(len(words), -1)
        # Squares of longer words' counts would not be exact in 32 bits.
        self.counts = counts.astype(np.float32 if self.lengths.max(initial=0) < 2048 else np.float64)

    def text(self, rows: np.ndarray, first: int, length: int) -> np.ndarray:
        return self.codes[self.starts[rows, None] + np.arange(first, first + length)]


def _group_hashes(letters: _Letters) -> np.ndarray:
    """A hash of each word's counts in each of the four groups of letters."""
    mixers = np.random.default_rng(0).integers(1, 1 << 62, len(_ALPHABET))
    counts = letters.counts.astype(np.int64)
    return np.stack([counts @ (mixers * (_GROUP == g)) for g in range(4)], axis=1)


def _with_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        groups = _group_hashes(_Letters(batch["word"]))
        yield pd.concat(
            [batch.assign(half=half, counts=groups[:, a] * 31 + groups[:, b]) for half, (a, b) in enumerate(_HALVES)]
        )


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in order, cut only between blocks."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        ends = np.flatnonzero((batch[_BLOCK].to_numpy()[1:] != batch[_BLOCK].to_numpy()[:-1]).any(axis=1)) + 1
        first = held and (held[-1][_BLOCK].iloc[-1].to_numpy() != batch[_BLOCK].iloc[0].to_numpy()).any()
        if len(ends) or first:
            cut = int(ends[-1]) if len(ends) else 0
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
            batch = batch.iloc[cut:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _close(letters: _Letters, edges: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs inside the blocks between ``edges`` whose squared distance is 1 or 2."""
    counts = letters.counts[:, letters.counts.any(axis=0)]
    half, one = (counts**2).sum(axis=1, keepdims=True) / -2, np.ones((len(counts), 1), counts.dtype)
    # The product of a row of each is their squared distance times -1/2.
    rows, columns = np.hstack([counts, half, one]), np.hstack([counts, one, half]).T
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start < 2:
            continue
        for top in range(start, end, TILE):
            bottom = min(top + TILE, end)
            reach = start + int(np.searchsorted(letters.lengths[start:end], letters.lengths[bottom - 1] + 1, "right"))
            gram = rows[top:bottom] @ columns[:, top:reach]
            at = np.flatnonzero(gram >= -1)
            a, b = np.divmod(at[gram.reshape(-1)[at] < 0], reach - top)
            upper = b > a
            pairs.append(np.stack([a[upper], b[upper]]) + top)
    a, b = np.concatenate(pairs, axis=1)
    near = letters.lengths[b] - letters.lengths[a] <= 1
    return a[near], b[near]


def _one_edit_apart(letters: _Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one edit; ``b`` is as long as ``a`` or one letter longer."""
    found = np.zeros(len(a), dtype=bool)
    lengths, longer = letters.lengths[a], letters.lengths[b] > letters.lengths[a]
    for length in np.unique(lengths):
        for more in (False, True):
            rows = np.flatnonzero((lengths == length) & (longer == more))
            for part in np.array_split(rows, len(rows) * int(length) // (1 << 24) + 1):
                short = letters.text(a[part], 0, length)
                same = short == letters.text(b[part], 0, length)
                if more:  # equal up to the added letter, and again behind it
                    before = np.logical_and.accumulate(same, axis=1).sum(axis=1)
                    same = short == letters.text(b[part], 1, length)
                    found[part] = before + np.logical_and.accumulate(same[:, ::-1], axis=1).sum(axis=1) >= length
                else:
                    found[part] = (~same).sum(axis=1) == 1
    return found


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_blocks(batches):
        letters = _Letters(rows["word"])
        blocks = rows[_BLOCK].to_numpy()
        edges = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
        a, b = _close(letters, edges)
        part, low, high, half = (rows[c].to_numpy() for c in ("part", "low", "high", "half"))
        hashes = _group_hashes(letters)
        same = hashes[a] == hashes[b]
        shared = np.stack([same[:, g] & same[:, h] for g, h in _HALVES], axis=1)
        here = (shared.argmax(axis=1) == half[a]) & ((part[a] != part[b]) | (low[a] == high[a]))
        a, b = a[here], b[here]
        near = _one_edit_apart(letters, a, b)
        a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
        words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        yield pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Both directions of every pair of words one edit apart: word, near, near_n.

    ``words`` has each word once, with its count n.
    """
    keyed = words.select("word", "n").mapInPandas(_with_blocks, "word string, n long, half int, counts long")
    sizes = keyed.groupBy("half", "counts").count().where(F.col("count") > block_words)
    parts = F.coalesce(F.ceil(F.col("count") / block_words), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # A fixed number: the rows are few, but each costs much time, so partitions must not be merged by their size.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        keyed.join(sizes, ["half", "counts"], "left")
        .select("word", "n", "half", "counts", parts.alias("parts"))
        .select("*", part.alias("part"), other.alias("other"))
        .select("word", "n", "half", "counts", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .repartition(tasks, *_BLOCK)
        .sortWithinPartitions(*_BLOCK, F.length("word"))
        .mapInPandas(_near, "word string, near string, near_n long")
    )


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Where the links word -> form lead in up to ``steps`` steps: word, root."""
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("top", "root").alias("root")), "forms")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the ``text`` column with the word that it is a variant of.

    Words have ``min_length`` letters and ``min_count`` occurrences at least. A
    word's ``form`` is the most frequent word one edit away from it (the first in
    code-point order, if several are), if that is ``ratio`` times as frequent;
    else NULL. ``root`` is where the forms lead in the end, the word itself if it
    has none. Also returned: n, n_near (how many words are one edit away) and
    form_n. NULL and empty texts have no words, repeated rows count again, and no
    words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "variants",
    )
    # Counts grow by the ratio with every step.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = _roots(forms, int(math.log(most, ratio)) + 1)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
