"""A toxicity classifier that is held even across identity terms.

Features are the words of a text and the first letters of its words, chosen by how
strongly they mark toxic texts. Every labelled text that names a group also has a
twin that names another group instead; besides the logistic loss, fitting penalises
the difference between the scores of twins, so a neutral mention of a group that
toxic texts often name does not count against a text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.labelled import training_rows
from storeline.llm.tables import id_and_text
from storeline.session import materialize

WORD = re.compile(r"\w+")
PREFIXES = (4, 5)

# Terms of one line name groups of one sort and can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("she", "he"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "locals", "refugees"), ("disabled", "abled"), ("elderly", "young"),
)
SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}


def terms_of(words: set[str]) -> set[str]:
    """Words, and word beginnings marked by a star."""
    return words.union(*[{w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES])


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights; a score is the logistic function of the sum over a text's terms."""

    intercept: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """Between 0 and 1, higher for toxic texts. The number of times a term occurs doesn't matter."""
        return self.score_words(set(WORD.findall(text.lower())))

    def score_words(self, words: set[str]) -> float:
        total = self.intercept + sum(sorted(self.weights[t] for t in terms_of(words) & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def _term_counts(rows: DataFrame) -> DataFrame:
    """In how many texts of each label every term occurs."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, label in zip(b.column("text"), b.column("label").to_pylist()):
                found = sorted(terms_of(set(WORD.findall(text.as_py().lower()))))
                yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.string()),
                                                  "label": pa.array([label] * len(found), pa.float64())})

    return rows.select("text", "label").mapInArrow(terms, "term string, label double") \
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))


def _features(rows: DataFrame, index: dict[str, int]) -> DataFrame:
    """Per labelled text the numbers of its terms and those of its twin (NULL without one)."""
    def pick(words: set[str]) -> list[int]:
        return sorted(index[t] for t in terms_of(words) & index.keys())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own, twins = [], []
            for text in b.column("text"):
                words = set(WORD.findall(text.as_py().lower()))
                own.append(pick(words))
                twins.append(pick({SWAP.get(w, w) for w in words}) if words & SWAP.keys() else None)
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(own, ints), pa.array(twins, ints)],
                                             ["label", "own", "twin"])

    return rows.select("text", "label").mapInArrow(number, "label double, own array<int>, twin array<int>")


def fit_weights(labels: np.ndarray, own: list[list[int]], twins: list[list[int] | None], n_terms: int,
                evenness: float = 10.0, ridge: float = 1e-3, steps: int = 400) -> tuple[float, np.ndarray]:
    """Minimise the logistic loss, ``evenness`` times the mean squared difference
    between the sums of twins, and a ridge penalty, by Adam. Labels are weighted so
    that toxic texts count a third of the whole."""
    flat = lambda rows: (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                         np.fromiter((i for r in rows for i in r), np.int64))
    row, col = flat(own)
    paired = [i for i, t in enumerate(twins) if t is not None]
    row_a, col_a = flat([own[i] for i in paired])
    row_b, col_b = flat([twins[i] for i in paired])
    weight = np.where(labels == 1, 1 / 3 / max(1, labels.sum()), 2 / 3 / max(1, (1 - labels).sum()))
    w, bias = np.zeros(n_terms), 0.0
    m, v = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, w[col], len(own))
        error = weight * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels)
        grad = np.bincount(col, error[row], n_terms) + ridge * w
        if paired:
            gap = np.bincount(row_a, w[col_a], len(paired)) - np.bincount(row_b, w[col_b], len(paired))
            pull = 2 * evenness * gap / len(paired)
            grad += np.bincount(col_a, pull[row_a], n_terms) - np.bincount(col_b, pull[row_b], n_terms)
        g = np.append(grad, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return float(bias), w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 20_000,
                       prior: float = 5.0) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside fold 0, copies of one
    text counted once, and on all terms that mark toxic texts. To weigh rare terms down,
    each one counts as if it stood in ``prior`` more texts with the usual share of toxic
    ones. Identity terms are always among them. Without toxic labels every score is 0."""
    rows = materialize(training_rows(docs, labels, label_col, max_rows).dropDuplicates(["text"]))
    totals = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0.0, (totals[1] or 0) - (totals[0] or 0.0)
    if not toxic:
        return ToxicityModel(-50.0, {})
    share = (toxic + 1) / (toxic + clean + 2)
    odds = F.log((F.col("toxic") + prior * share) / share / ((F.col("clean") + prior * (1 - share)) / (1 - share)))
    marked = _term_counts(rows).where((odds > 1.5) | F.col("term").isin(*SWAP)).select("term").orderBy("term")
    index = {r["term"]: i for i, r in enumerate(marked.collect())}
    found = sorted(_features(rows, index).collect(), key=lambda r: (r["own"], r["label"], r["twin"] or []))
    bias, weights = fit_weights(np.array([r["label"] for r in found]), [r["own"] for r in found],
                                [r["twin"] for r in found], len(index))
    return ToxicityModel(bias, {t: float(weights[i]) for t, i in index.items() if abs(weights[i]) > 1e-3})


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every document. NULL and empty texts have the score
    of a text without words; repeated rows each keep a result."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [model.score(t.as_py()) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([model.score(t.as_py() or "") < threshold for t in b.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
