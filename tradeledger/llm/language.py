"""Language identification by known words, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. An
unseen word is read as character n-grams: at each position the longest n-gram
known from training counts, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

TRAINING_ROWS = 20_000  # about as many labelled documents are used to fit the model
WORDS_PER_LANGUAGE = 20_000
GRAM_SIZES = (4, 3, 2, 1)
UNKNOWN = "und"
REJECT_BELOW = 0.5
EVIDENCE_WORDS = 20  # a long text counts as this many words, since its words repeat one another's evidence
_CACHED_WORDS = 200_000
_LETTERS = re.compile(r"[^\W\d_]+")
_LETTERS_SPARK = r"[^\p{L}]+"


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``weights`` for each known word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray
    _unseen: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def backed_off(self, word: str) -> np.ndarray:
        """Evidence of an unseen word: the mean over its positions of the longest known n-gram there."""
        evidence = self._unseen.get(word)
        if evidence is None:
            marked, found = f"^{word}$", []
            for at in range(len(marked)):
                grams = (self.grams.get(marked[at : at + size]) for size in GRAM_SIZES)
                found.append(next((g for g in grams if g is not None), None))
            rows = [g for g in found if g is not None]
            evidence = self.weights[rows].sum(axis=0) / len(marked)
            if len(self._unseen) < _CACHED_WORDS and len(word) < 100:
                self._unseen[word] = evidence
        return evidence

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; ``und`` and 0 without a letter."""
        counts = Counter(_LETTERS.findall((text or "").lower()))
        for run in [r for r in counts if not r.isalpha()]:
            # The pattern also takes number signs such as ½.
            n = counts.pop(run)
            for word in "".join(c if c.isalpha() else " " for c in run).split():
                counts[word] += n
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        rows, times, total = [], [], np.zeros(len(self.languages))
        for word, n in counts.items():
            row = self.words.get(word)
            if row is None:
                total += n * self.backed_off(word)
            else:
                rows.append(row)
                times.append(n)
        total += np.array(times, dtype=np.float64) @ self.weights[rows]
        n = sum(counts.values())
        total *= min(n, EVIDENCE_WORDS) / n
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(odds.max() / odds.sum())

    def column(self, text: Column) -> Column:
        """Struct of lang_pred and score for a text column."""
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

        return predicted(text)


def fit_language_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn word frequencies from documents with text and a language.

    About ``rows`` documents, chosen by a hash of their id, are counted with
    Spark. About ``WORDS_PER_LANGUAGE`` of the commonest words of each language
    are known as words; all words count towards the n-grams, by which rarer ones
    are read. Documents without text or language teach nothing; without any
    other the model calls every text ``und``.
    """
    labelled = docs.filter("text is not null and lang is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), _LETTERS_SPARK)).alias("word")).filter("word != ''")
    counts = written(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    # Both results are small: a bounded number of words, and strings of at most four letters.
    return _model(_commonest_words(counts).toPandas(), _gram_counts(counts).toPandas())


def _gram_counts(counts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the marked words of a language: lang, word, n."""
    letters = F.split(F.concat(F.lit("^"), "word", F.lit("$")), "")
    marked = counts.select("lang", "n", letters.alias("letters"))

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("letters") - size + 1)
        found = F.transform(starts, lambda at: F.array_join(F.slice("letters", at, F.lit(size)), ""))
        return F.when(F.size("letters") >= size, found).otherwise(F.array().cast("array<string>"))

    every = F.flatten(F.array(*map(grams, GRAM_SIZES)))
    return marked.select("lang", "n", F.explode(every).alias("word")).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _commonest_words(counts: DataFrame, limit: int = WORDS_PER_LANGUAGE) -> DataFrame:
    """About ``limit`` commonest words of each language.

    Only the distinct counts of a language are ranked, never its words, so no
    task gets a whole vocabulary. Of the words that tie for the last places, a
    share chosen by hash is kept that fills them.
    """
    ties = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("tied"))
    above = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(limit) - F.coalesce(F.sum("tied").over(above), F.lit(0))
    shares = ties.select("lang", "n", (room / F.col("tied")).alias("share")).filter(F.col("share") > 0)
    place = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) / 1_000_000
    return counts.join(shares, ["lang", "n"]).filter(place < F.col("share")).select("lang", "word", "n")


def _model(words: pd.DataFrame, grams: pd.DataFrame) -> LanguageModel:
    """Log frequencies of words and n-grams, both counted in columns lang, word and n."""
    languages = sorted(words["lang"].unique())
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    tables, names = [], []
    for counts in (words, grams):
        rows, distinct = pd.factorize(counts["word"], sort=True)
        table = np.full((len(distinct), len(languages)), 0.5)
        np.add.at(table, (rows, np.searchsorted(languages, counts["lang"])), counts["n"].to_numpy())
        tables.append(np.log(table / table.sum(axis=0)))
        names.append(distinct)
    return LanguageModel(
        languages,
        {w: i for i, w in enumerate(names[0])},
        {g: len(names[0]) + i for i, g in enumerate(names[1])},
        np.concatenate(tables),
    )
