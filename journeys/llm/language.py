"""Language identification that looks at words first.

A word seen in training is scored by the logarithm of its frequency in each
language. For other words, the model falls back to the longest character n-grams it
knows: if it has seen none of length 5, it tries 4, and so on. Counts come
from labelled documents by a distributed count. The model keeps the most frequent
words and n-grams of each language, so a common language takes no room from a rare one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeys.llm.common import checkpointed, whole_row

#: Documents that a model is fitted on, chosen evenly from all labelled ones.
TRAINING_DOCUMENTS = 4_000
#: Of a language that has fewer among these, so many are taken, or all.
LANGUAGE_DOCUMENTS = 1_000
#: Words, and n-grams of each length, that a model keeps of each language.
MODEL_ENTRIES = 6_000
LONGEST = 5
UNKNOWN = "und"

#: Letters with their marks; no other signs, such as fractions or numbers in circles.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
#: Words whose scores a task remembers.
REMEMBERED = 200_000


def grams(word: str, length: int) -> Iterator[str]:
    """Character n-grams of a word, with its borders marked in all but single characters."""
    marked = f"<{word}>" if length > 1 else word
    return (marked[at : at + length] for at in range(len(marked) - length + 1))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (lang, length, gram) in batches of (lang, text).

    Whole words have length 0. N-grams are counted once for each different word
    of a batch, as they stand in for words that are rare.
    """
    for batch in batches:
        languages: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            languages.setdefault(lang, Counter()).update(WORD.findall((text or "").lower()))
        for lang, words in languages.items():
            for length in range(LONGEST + 1):
                found = Counter(g for word in words for g in grams(word, length)) if length else words
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * len(found), pa.string()),
                        "length": pa.array([length] * len(found), pa.int32()),
                        "gram": pa.array(found.keys(), pa.string()),
                        "n": pa.array(found.values(), pa.int64()),
                    }
                )


@dataclass
class Model:
    """Log frequencies by language; ``rows`` has the row in ``scores`` of each known (length, gram)."""

    languages: list[str]
    rows: dict[tuple[int, str], int]
    scores: np.ndarray

    def word(self, word: str) -> np.ndarray | None:
        """Scores of a word, from itself or from its longest known n-grams; None if nothing is known."""
        if (known := self.rows.get((0, word))) is not None:
            return self.scores[known]
        for length in range(LONGEST, 0, -1):
            if found := [row for gram in grams(word, length) if (row := self.rows.get((length, gram))) is not None]:
                return self.scores[found].mean(axis=0)
        return None


class Scorer(dict):
    """Predicts languages; maps words that it has met to their row in ``scores``, or to 0 if nothing is known."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.scores = np.zeros((REMEMBERED + 1, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        scores = self.model.word(word)
        self[word] = at = 0 if scores is None else len(self) + 1
        if at:
            self.scores[at] = scores
        return at

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """Language, its probability, and how many words of the text the model knew something about."""
        words = WORD.findall((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0, 0
        total, known = np.zeros(len(self.model.languages)), 0
        for start in range(0, len(words), REMEMBERED // 2):
            block = words[start : start + REMEMBERED // 2]
            if len(self) + len(block) > REMEMBERED:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, block), np.int64, len(block))
            total += self.scores[rows].sum(axis=0, dtype=float)
            known += np.count_nonzero(rows)
        odds = np.exp(total - total.max())
        return self.model.languages[int(odds.argmax())], float(odds.max() / odds.sum()), int(known)


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, entries: int = MODEL_ENTRIES) -> Model:
    """A model of the languages in ``lang``, learnt from ``text``.

    It is fitted on about ``documents`` of the labelled rows, picked by a hash of the text, and on
    more of rare languages, up to ``LANGUAGE_DOCUMENTS`` of each. Rows without a label
    or text are left out; without any other, the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = checkpointed(labelled.groupBy("lang").agg(F.count("*").alias("size")))
    share = documents / max(1, sizes.agg(F.sum("size")).first()[0] or 0)
    sizes = sizes.select("lang", F.greatest(F.lit(share), LANGUAGE_DOCUMENTS / F.col("size")).alias("share"))
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(picked).select("lang", "text")
    counts = sample.mapInArrow(count_grams, "lang string, length int, gram string, n bigint")
    counts = counts.groupBy("length", "gram", "lang").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram")  # the sample bounds what one language has
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts")
    by_gram = counts.withColumn("rank", F.row_number().over(own)).groupBy("length", "gram").agg(by_lang, F.min("rank").alias("rank"))
    kept = by_gram.where(F.col("rank") <= entries).collect()
    languages = sorted({lang for row in kept for lang in row.counts})
    counts = np.array([[row.counts.get(lang, 0) for lang in languages] for row in kept], float).reshape(len(kept), len(languages))
    lengths = np.array([row.length for row in kept])
    for length in set(lengths.tolist()):
        own = lengths == length
        counts[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * own.sum()))
    return Model(languages, {(row.length, row.gram): at for at, row in enumerate(kept)}, counts)


def scored(scorer: Scorer, texts: pa.Array) -> pa.Array:
    found = [scorer.predict(t.as_py()) for t in texts]
    columns = [pa.array([f[at] for f in found], t) for at, t in enumerate((pa.string(), pa.float64(), pa.int64()))]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "known_words"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Columns of ``docs`` in the struct ``row``, with ``lang_pred``, ``score`` and ``known_words``.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known_words bigint")
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in texts:
            yield scored(scorer, batch)

    return docs.select(whole_row(), predicted("text").alias("found")).select("row", "found.*")
