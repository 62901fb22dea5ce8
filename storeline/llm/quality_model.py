"""A sparse rule ensemble that scores text quality.

Shallow trees over text statistics give conjunctive rules (every path from a root),
a logistic regression with a lasso penalty keeps few of them, and the kept rules
become one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.labelled import training_rows
from storeline.llm.quality_rules import text_statistics
from storeline.session import materialize

# A condition: statistic, whether it must be at most the threshold (or above it), threshold.
Condition = tuple[str, bool, float]

STATISTICS = {
    "n_words": lambda: F.col("n_words"),
    "word_length": lambda: F.col("word_chars") / _words(),
    "symbols": lambda: F.col("n_symbols") / _words(),
    "capitals": lambda: F.col("n_capitals") / _words(),
    "stop_words": lambda: F.col("n_stop_words") / _words(),
    "repeats": lambda: F.col("n_repeat_words") / _words(),
    "duplicate_lines": lambda: F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    "line_words": lambda: F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
}


def _words() -> Column:
    return F.greatest(F.col("n_words"), F.lit(1))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics that rules are about, as doubles."""
    return text_statistics(docs, id_col, text_col).select(
        "doc_id", *[make().cast("double").alias(name) for name, make in STATISTICS.items()])


def tree_rules(forest) -> list[tuple[Condition, ...]]:
    """The conditions on the way to every node of every tree, without repeats."""
    names, found = list(STATISTICS), {}

    def walk(node, path: tuple[Condition, ...]) -> None:
        if path:
            found[tuple(sorted(set(path)))] = None
        if node.numDescendants() > 0:
            split = node.split()
            name, at = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, True, at)))
            walk(node.rightChild(), (*path, (name, False, at)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return list(found)


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """Whether a row meets all conditions of a rule."""
    return reduce(lambda a, b: a & b, [F.col(n) <= t if below else F.col(n) > t for n, below, t in rule])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score as an expression over the columns of ``statistics``."""
        total = reduce(lambda a, b: a + b, [F.when(rule_column(r), F.lit(w)).otherwise(0.0) for r, w in self.weights],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def lasso_weights(met: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 1000) -> tuple[float, np.ndarray]:
    """The intercept and weights that minimise the mean logistic loss plus ``penalty``
    times the sum of absolute weights, by accelerated proximal gradient steps.
    ``met`` has a row per text and a column per rule."""
    x = np.hstack([np.ones((len(met), 1)), met])
    patterns, at = np.unique(x, axis=0, return_inverse=True)  # texts that meet the same rules count as one
    share = np.bincount(at.ravel()) / len(x)
    positive = np.bincount(at.ravel(), labels) / len(x)
    size = 4 / np.linalg.eigvalsh(patterns.T * share @ patterns)[-1]
    shrink = np.full(x.shape[1], size * penalty)
    shrink[0] = 0
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        error = share / (1 + np.exp(-(patterns @ ahead))) - positive
        moved = ahead - size * (error @ patterns)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return float(weights[0]), weights[1:]


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000,
                      trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on at most ``max_rows`` labelled documents outside fold 0, copies of one text
    counted once. Labels of one class only, or none, give a constant score.

    Spark measures the texts and grows the trees. The lasso runs on the driver, over
    the few statistics of those rows.
    """
    rows = training_rows(docs, labels, label_col, max_rows).dropDuplicates(["text"]).withColumn("key", F.struct("doc_id", "label"))
    measured = materialize(statistics(rows, "key").select(F.col("doc_id.label").alias("label"), *STATISTICS))
    sample = measured.toPandas()
    if sample["label"].nunique() < 2:
        return RuleModel(0.0 if sample.empty else 10.0 * (2 * sample["label"][0] - 1), ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(measured.coalesce(8))
    rules = tree_rules(RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=7).fit(vectors))
    if not rules:
        return RuleModel(0.0, ())
    met = np.column_stack([np.logical_and.reduce([(sample[n] <= t) if below else (sample[n] > t)
                                                  for n, below, t in rule]) for rule in rules])
    intercept, weights = lasso_weights(met, sample["label"].to_numpy(), penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-9))


def score_quality(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document. NULL and
    empty texts are scored as texts without words; repeated rows each keep a result."""
    return statistics(docs, id_col, text_col).select("doc_id", model.score().alias("score"))
