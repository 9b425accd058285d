"""Quality of documents by two classifiers that teach each other.

One classifier sees only the text (hashed words and the beginnings and endings of words), the other only the
document's metadata (source, language, length and line layout). Both start from the labelled sample. In each
round, both score all unlabelled documents, either labels those it is surest about, and the other learns from them. At the end
both views are calibrated together on labelled documents that neither has learnt from, and every document
gets the combined probability of good quality.

The labelled sample is bounded (``SAMPLE``, chosen by hash), as is what a view teaches the other in a round
(``TAUGHT``, the surest of all unlabelled documents). Missing texts count as empty, and a missing source or language is a value of its own. Without
labels of both classes, every document gets the labels' mean, or 1 without any.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.terms import FactorizationMachine, Terms, fit, sigmoid
from wardstat.settings import materialize

#: Labelled documents of each class that are learnt from at most.
SAMPLE = 4000
ROUNDS = 3
#: Documents that a view labels for the other in a round at most, and how sure it must be.
TAUGHT, SURE = 600, 0.95
TEXT_TERMS = Terms(beginnings=(3,), endings=(1, 2, 3), runs=True)
METADATA_TERMS = Terms()


def metadata(text: Column, source: Column, lang: Column) -> Column:
    """A document's metadata as words: source, language, and powers of two of its length and line length."""
    length = F.coalesce(F.length(text), F.lit(0))
    lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"))), F.lit(0)) + 1

    def word(name: str, value: Column) -> Column:
        return F.concat(F.lit(name), F.coalesce(F.regexp_replace(value.cast("string"), r"\s", "_"), F.lit("?missing")))

    size, per_line = F.floor(F.log2(length + 1)), F.floor(F.log2(length / lines + 1))
    return F.concat_ws(" ", word("source=", source), word("lang=", lang), word("length=", size), word("line=", per_line))


@dataclass
class _View:
    """One view of the documents it has been taught: their terms, labels and weights, and the model learnt from them."""

    terms: Terms
    rows: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    places: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    model: FactorizationMachine | None = None

    @property
    def n(self) -> int:
        return len(self.labels)

    def add(self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> None:
        for first, _, rows, places in self.terms.of(texts):
            self.rows = np.concatenate([self.rows, self.n + first + rows])
            self.places = np.concatenate([self.places, places])
        self.labels, self.weights = np.concatenate([self.labels, labels]), np.concatenate([self.weights, weights])

    def learn(self) -> np.ndarray:
        """Fit on rows of positive weight; the logit of every row."""
        labels, weights = self.labels, self.weights
        used = np.flatnonzero(weights > 0)
        new = np.full(self.n, -1)
        new[used] = np.arange(len(used))
        keep = new[self.rows] >= 0
        self.model = fit(new[self.rows[keep]], self.places[keep], labels[used], weights[used], factors=0, steps=80)
        return self.model.logits(self.rows, self.places, self.n)


@dataclass
class QualityModel:
    """Both views' models, and the bias and weights that combine their logits."""

    text: FactorizationMachine
    metadata: FactorizationMachine
    combine: np.ndarray


def _calibrate(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bias and non-negative weights of a logistic regression on the views' logits, by Newton's steps."""
    x = np.column_stack([np.ones(len(labels)), np.clip(logits, -10, 10)])
    beta = np.array([0.0, 0.5, 0.5])
    weights = weights / weights.mean()
    for _ in range(25):
        p = sigmoid(x @ beta)
        slope = x.T @ (weights * (p - labels)) + 1.0 * (beta - [0, 0.5, 0.5])
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(3)
        beta = beta - np.linalg.solve(bend, slope)
    return np.array([beta[0], max(0.0, beta[1]), max(0.0, beta[2])])


def _logits(model: FactorizationMachine, terms: Terms, texts: pa.Array) -> np.ndarray:
    wanted = model.mask()
    found = [model.logits(rows, places, n) for _, n, rows, places in terms.of(texts, wanted)]
    return np.concatenate(found) if found else np.zeros(0)


def _logit(view: _View) -> Callable:
    """A column function from a view's text to its model's logit."""
    model, terms = view.model, view.terms

    @F.arrow_udf("double")
    def logit(texts: pa.Array) -> pa.Array:
        return pa.array(_logits(model, terms, texts))

    return logit


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train both views on ``labels`` (doc_id, quality) and on unlabelled ``documents``."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    totals = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = known.where("quality = 1").orderBy(*order).limit(SAMPLE).union(known.where("quality = 0").orderBy(*order).limit(SAMPLE))
    documents = documents.select("doc_id", "text", metadata(F.col("text"), F.col("source"), F.col("lang")).alias("metadata"))
    sample = documents.join(F.broadcast(picked), "doc_id").toArrow()
    quality = sample["quality"].to_numpy(zero_copy_only=False).astype(np.float64)
    none = FactorizationMachine(np.zeros(0, int), 0.0, np.zeros(0), np.zeros((0, 0)))
    if len(set(quality)) < 2:
        mean = float(quality.mean()) if len(quality) else 1.0
        return QualityModel(none, none, np.array([60 * mean - 30, 0, 0]))

    ids = sample["doc_id"].to_numpy().astype(np.uint64)
    calibration = ((ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(4) == 0)
    ones = max(1, (quality == 1).sum())
    share = np.where(quality == 1, totals.get(1, 0) / ones, totals.get(0, 0) / max(1, (quality == 0).sum()))
    views = {"text": _View(TEXT_TERMS), "metadata": _View(METADATA_TERMS)}
    for name, view in views.items():
        view.add(sample[name], quality, np.where(calibration, 0.0, share))
    taught = {name: picked.select("doc_id").limit(0) for name in views}
    for round in range(ROUNDS + 1):
        logits = [view.learn()[: len(quality)] for view in views.values()]
        if round == ROUNDS:
            break
        scores = (_logit(view)(F.col(name)).alias(name) for name, view in views.items())
        scored = materialize(documents.where("doc_id is not null").select("doc_id", *scores), "scored")
        # Labelled documents are left out only now, so that ids and scores are moved, not texts.
        scored = scored.join(labels.select("doc_id"), "doc_id", "left_anti")
        for teacher, pupil in (("text", "metadata"), ("metadata", "text")):
            # At most TAUGHT ids a round, so they can be broadcast.
            sure = scored.where(F.abs(teacher) >= float(np.log(SURE / (1 - SURE)))).join(F.broadcast(taught[pupil]), "doc_id", "left_anti")
            sure = sure.orderBy(F.abs(teacher).desc(), *order).limit(TAUGHT).select("doc_id", (F.col(teacher) > 0).cast("double").alias("label"))
            sure = materialize(sure, "taught")
            taught[pupil] = taught[pupil].union(sure.select("doc_id"))
            new = documents.join(F.broadcast(sure.dropDuplicates(["doc_id"])), "doc_id").select("label", pupil).toArrow()
            views[pupil].add(new[pupil], new["label"].to_numpy(), np.full(len(new), share.mean() / 2))
    combine = _calibrate(np.column_stack(logits)[calibration], quality[calibration], share[calibration])
    return QualityModel(views["text"].model, views["metadata"].model, combine)


def score_quality(documents: DataFrame, labels: DataFrame, into: str = "quality_score") -> DataFrame:
    """``documents`` (text, source, lang) with the probability of good quality in column ``into``."""
    model = fit_quality(documents, labels)

    def logits(part: FactorizationMachine, terms: Terms, texts: pa.Array) -> np.ndarray:
        return np.clip(_logits(part, terms, texts), -10, 10)

    @F.arrow_udf("double")
    def score(texts: pa.Array, about: pa.Array) -> pa.Array:
        bias, by_text, by_metadata = model.combine
        both = by_text * logits(model.text, TEXT_TERMS, texts) + by_metadata * logits(model.metadata, METADATA_TERMS, about)
        return pa.array(sigmoid(bias + both))

    return documents.withColumn(into, score(F.col("text"), metadata(F.col("text"), F.col("source"), F.col("lang"))))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the probability of good quality and whether to keep it (at least one half)."""
    scored = score_quality(documents.select("doc_id", "text", "source", "lang"), labels, "score")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
