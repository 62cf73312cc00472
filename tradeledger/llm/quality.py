"""A text quality score from a sparse ensemble of rules.

Small boosted trees are grown over text statistics of labelled documents; each
path from a root to a node becomes a rule, such as "few distinct words and many
symbols". A logistic regression with an L1 penalty then picks and weighs the
few rules that matter. The model is a plain list of weighted conditions, which
is compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000  # about as many labelled rows are used to fit the model, whatever the corpus size
REJECT_BELOW = 0.7

_SYMBOLS = r"[^\p{L}\p{N}\s.,;:'’\"!?()-]+"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text as columns; 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    n_words = F.size(words).cast("double")
    lines = F.split(text, "\n")
    per_word = lambda pattern: F.regexp_count(text, F.lit(pattern)) / n_words
    return {
        "words": n_words,
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": n_words / F.size(lines),
        "symbols": per_word(_SYMBOLS),
        "capitals": per_word(r"\p{Lu}{2,}"),
        "exclamations": per_word(r"[!?]+"),
        "stops": per_word(r"[.,;:]+"),
        "digits": per_word(r"[0-9]+"),
    }


@dataclass(frozen=True)
class Rule:
    """Weight added to the score where every condition holds.

    A condition is (statistic, threshold, above): above says whether the
    statistic must exceed the threshold or stay at or below it.
    """

    conditions: tuple[tuple[str, float, bool], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        held = [statistics[n] > t if above else statistics[n] <= t for n, t, above in self.conditions]
        return F.when(reduce(lambda a, b: a & b, held), F.lit(self.weight)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights and the score's intercept."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality.

        The statistics are bound once as a lambda's argument; otherwise a filter
        on the score would compute them anew for every rule that reads them.
        """
        found = F.struct(*(c.alias(n) for n, c in text_statistics(text).items()))
        return F.transform(F.array(found), self._probability)[0]

    def _probability(self, statistics: Column) -> Column:
        total = reduce(lambda a, b: a + b, (r.column(statistics) for r in self.rules), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def scored(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with the score added."""
        return docs.withColumn(name, self.score(docs[text]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn the model from documents that have a quality label of 0 or 1.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. About
    ``rows`` labelled rows, chosen by a hash of their id, are used. Without
    labelled rows nothing can be learned and every text scores 1.
    """
    labels = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about ``rows`` pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = text_statistics(F.col("text"))
    table = sample.select("quality", *(c.alias(n) for n, c in statistics.items())).toPandas()
    if table.empty:
        return QualityModel(40.0, ())
    # Rows arrive in any order; sorting makes the fit repeatable.
    values = table.sort_values(list(table.columns)).to_numpy(np.float64)
    return _fit(values[:, 1:], values[:, 0], list(statistics))


def _fit(x: np.ndarray, y: np.ndarray, names: list[str]) -> QualityModel:
    paths = sorted(_tree_paths(x, y))
    held = np.stack([_holds(x, path) for path in paths], axis=1).astype(np.float64) if paths else np.zeros((len(y), 0))
    intercept, weights = _lasso_logistic(held, y)
    rules = tuple(
        Rule(tuple((names[i], t, above) for i, t, above in path), float(w))
        for path, w in zip(paths, weights, strict=True)
        if w
    )
    return QualityModel(float(intercept), rules)


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    return np.logical_and.reduce([x[:, i] > t if above else x[:, i] <= t for i, t, above in path])


def _tree_paths(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, least: int = 20) -> set:
    """Conditions on the way to every node of gradient-boosted trees."""
    cuts = [np.unique(np.quantile(c, np.linspace(0.01, 0.99, 50))) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    total, paths = np.zeros(len(y)), set()

    def grow(rows: np.ndarray, residual: np.ndarray, path: tuple) -> None:
        if path:
            paths.add(tuple(sorted(path)))
        split = _best_split(binned[:, rows], residual[rows], least) if len(path) < depth else None
        if split is None:
            total[rows] += residual[rows].sum() / (0.25 * len(rows) + 1.0)
            return
        feature, cut = split
        above = binned[feature, rows] > cut
        for side in (False, True):
            grow(rows[above == side], residual, (*path, (feature, float(cuts[feature][cut]), side)))

    for _ in range(trees):
        grow(np.arange(len(y)), y - 1 / (1 + np.exp(-total)), ())
    return paths


def _best_split(binned: np.ndarray, residual: np.ndarray, least: int) -> tuple[int, int] | None:
    best, found, n, s = 1e-6, None, len(residual), residual.sum()
    for feature, bins in enumerate(binned):
        count = np.cumsum(np.bincount(bins, minlength=51))[:-1]
        below = np.cumsum(np.bincount(bins, residual, minlength=51))[:-1]
        fits = (count >= least) & (n - count >= least)
        gain = np.where(fits, below**2 / np.maximum(count, 1) + (s - below) ** 2 / np.maximum(n - count, 1) - s * s / n, 0)
        if gain.max(initial=0) > best:
            best, found = gain.max(), (feature, int(gain.argmax()))
    return found


def _lasso_logistic(held: np.ndarray, y: np.ndarray, penalty: float = 0.002, steps: int = 600) -> tuple[float, np.ndarray]:
    """Accelerated proximal gradient descent; the intercept is not penalised."""
    design = np.column_stack([np.ones(len(y)), held])
    limit = np.full(design.shape[1], penalty)
    limit[0] = 0
    rate = 4 * len(y) / max(np.linalg.norm(design.T @ design, 2), 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    for step in range(steps):
        gradient = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        moved = ahead - rate * gradient
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * limit, 0)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights[0], weights[1:]
