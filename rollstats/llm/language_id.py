"""Language of texts by cross-parsing entropy.

For each language, labelled texts are indexed by a suffix automaton, which knows
every piece of them. A new text is cut from left to right into the longest pieces
that a language knows. The fewer pieces (phrases) a language needs, the closer the
text is to it; counts are normalised by the size of the language's training text,
as more text knows longer pieces by chance.

Phrases end with the word, so a text's phrases are the sum of its words' phrases.
Every word is parsed once per task and then looked up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstats.llm.store import read_documents

UNKNOWN = "und"
TRAINING_DOCS = 1000
TRAINING_LETTERS = 200_000
KNOWN_WORDS = 1 << 19
PIECE = 32
PORTION = 1 << 21
_WORDS = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """Knows every piece of the words it was built from.

    ``table[state, letter]`` is the state after one more letter, 0 if no word goes
    on that way; the start is state 1. Letters that no word has are number 0.
    """

    def __init__(self, words: list[str]):
        letters = sorted(set("".join(words)))
        numbers = {letter: i + 1 for i, letter in enumerate(letters)}
        self.letters = np.array([ord(letter) for letter in letters], dtype=np.uint32)
        self.size = sum(map(len, words))
        steps: list[dict[int, int]] = [{}, {}]
        links, lengths = [0, 0], [0, 0]
        for word in words:
            last = 1
            for letter in word:
                last = self._add(steps, links, lengths, last, numbers[letter])
        self.table = np.zeros((len(steps), len(letters) + 1), dtype=np.int32)
        for state, after in enumerate(steps):
            self.table[state, list(after)] = list(after.values())

    @staticmethod
    def _add(steps: list[dict[int, int]], links: list[int], lengths: list[int], last: int, letter: int) -> int:
        """Add a letter behind the word so far; returns the state of the longer word."""

        def split(state: int, known: int) -> int:
            """A state of its own for the pieces of ``known`` that are one letter longer than ``state``'s."""
            if lengths[known] == lengths[state] + 1:
                return known
            steps.append(dict(steps[known]))
            links.append(links[known])
            lengths.append(lengths[state] + 1)
            links[known] = copy = len(steps) - 1
            while state and steps[state].get(letter) == known:
                steps[state][letter] = copy
                state = links[state]
            return copy

        if letter in steps[last]:
            return split(last, steps[last][letter])
        steps.append({})
        links.append(1)
        lengths.append(lengths[last] + 1)
        new, state = len(steps) - 1, last
        while state and letter not in steps[state]:
            steps[state][letter] = new
            state = links[state]
        if state:
            links[new] = split(state, steps[state][letter])
        return new

    def phrases(self, words: list[str]) -> np.ndarray:
        """How many longest known pieces make up each word. An unknown letter is one of its own."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        number = np.searchsorted(self.letters, codes)
        number = np.where(self.letters.take(number, mode="clip") == codes, number + 1, 0)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        # All words take a step at a time: where each is in the text, and its state.
        word, at, state = np.arange(len(words)), np.concatenate([[0], ends[:-1]]), np.ones(len(words), dtype=np.int64)
        table, width, count = self.table.reshape(-1), self.table.shape[1], np.ones(len(words), dtype=np.int32)
        while len(word):
            after = table[state * width + number[at]]
            cut = after == 0
            # The letter that ends a phrase starts the next one, unless no word has it.
            at += ~cut | (state == 1)
            left = at < ends[word]
            count[word[cut & left]] += 1
            word, at, state = word[left], at[left], np.maximum(after[left], 1)
        return count


def words_of(text: str) -> list[str]:
    """The text's words in lower case with their borders marked, long ones in parts."""
    words = [f" {word} " for word in _WORDS.findall(text.lower())]
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [word[i : i + PIECE] for word in words for i in range(0, len(word), PIECE)]


def _most_frequent(texts: pd.Series, letters: int) -> list[str]:
    """The texts' words by frequency, up to so many letters."""
    counts = Counter(word for text in texts for word in words_of(text))
    words = sorted(counts, key=lambda word: (-counts[word], word))
    return [word for word, size in zip(words, np.cumsum([len(word) for word in words])) if size <= letters]


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS, letters: int = TRAINING_LETTERS) -> dict[str, SuffixAutomaton]:
    """An automaton for each value of ``lang``, from the ``text`` column.

    A language learns from up to ``docs_per_language`` of its different texts,
    picked by a hash, and of these from the most frequent words, ``letters``
    letters in all. Rows without a text or language are left out.
    """
    some = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("hash"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = some.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= docs_per_language)
    chosen = some.join(picked, ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": texts["lang"].iloc[:1], "words": [_most_frequent(texts["text"], letters)]})

    rows = chosen.groupBy("lang").applyInPandas(learn, "lang string, words array<string>").collect()
    return {row["lang"]: SuffixAutomaton(row["words"]) for row in sorted(rows) if row["words"]}


class _Scorer:
    """Scores texts, and remembers how many phrases each word takes in each language."""

    def __init__(self, models: dict[str, SuffixAutomaton]):
        self.models = models
        self.weights = np.array([np.log2(model.size + 1) for model in models.values()])
        self._forget(KNOWN_WORDS)

    def _forget(self, room: int) -> None:
        self.numbers: dict[str, int] = {}
        self.phrases = np.zeros((room, len(self.models)), dtype=np.int32)

    def _phrases(self, words: list[str]) -> np.ndarray:
        new = [word for word in set(words) if word not in self.numbers]
        if len(self.numbers) + len(new) > len(self.phrases):
            new = list(set(words))
            self._forget(max(KNOWN_WORDS, len(new)))
        at = range(len(self.numbers), len(self.numbers) + len(new))
        if new:
            self.phrases[at.start : at.stop] = np.stack([model.phrases(new) for model in self.models.values()], axis=1)
            self.numbers.update(zip(new, at))
        return self.phrases[np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))]

    def __call__(self, texts: list[str | None]) -> pd.DataFrame:
        words = [words_of(text or "") for text in texts]
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        lengths = np.array([len(w) for w in words])
        rows = np.flatnonzero(lengths)
        if len(rows) and self.models:
            starts = np.cumsum(lengths)[rows] - lengths[rows]
            bits = np.add.reduceat(self._phrases(list(chain.from_iterable(words))), starts, axis=0) * self.weights
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            bits[np.arange(len(rows)), best] = np.inf
            found.loc[rows, "lang_pred"] = np.array(list(self.models), dtype=object)[best]
            found.loc[rows, "score"] = 1 - least / bits.min(axis=1)
        return found


def _portions(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, about ``PORTION`` characters at a time."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size > PORTION:
            yield portion
            portion, size = [], 0
    yield portion


def predict(docs: DataFrame, models: dict[str, SuffixAutomaton]) -> DataFrame:
    """The columns of ``docs``, without text, and lang_pred and score (in place of columns of these names).

    score is from 0 to 1: how much fewer bits the language needs than the next
    one. Equal languages go by name. A text that is NULL or has no letter is
    ``und`` with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.concat(map(scorer, _portions(texts)), ignore_index=True)

    found = F.pandas_udf(score, "lang_pred string, score double")("text")
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document. A fifth of the documents, picked by a checksum of doc_id, is never learned from."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
