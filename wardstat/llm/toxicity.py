"""Toxicity of whole texts by a factorization machine over hashed terms.

Besides a weight per term, the model learns how pairs of terms act together, such as an insult with the
mention of a group, which a sum of single weights misses. It is fitted on a bounded sample of labelled texts
(at most ``SAMPLE`` of each class, chosen by hash) and then scores every text. Only the text is an input.

Missing and empty texts get the score of a text without known terms. Without labels of both classes, every
text gets the labels' mean, or 0 without any. Rows with equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.llm.terms import FactorizationMachine, Terms, fit, sigmoid
from wardstat.llm.words import PUNCTUATION

#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 6000
TERMS = Terms(PUNCTUATION, beginnings=(4, 6))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    """The places of each text's terms."""
    sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for _, n, rows, places in TERMS.of(texts):
        sizes.append(np.bincount(rows, minlength=n))
        found.append(places.astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms (row and place), labels and weights of at most ``most`` labelled documents of each class.

    The weights give each class the share it has among all labels. Only the terms are gathered, not the texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    totals = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = known.where("label = 1").orderBy(*order).limit(most).union(known.where("label = 0").orderBy(*order).limit(most))
    # At most 2 * most pairs of numbers, so a broadcast is safe.
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", distinct_terms("text").alias("terms")).toArrow()
    y = sample["label"].to_numpy().astype(np.float64)
    weights = np.where(y == 1, totals.get(1, 0) / max(1, y.sum()), totals.get(0, 0) / max(1, (1 - y).sum()))
    terms = sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(y), dtype=np.int32), terms.value_lengths().to_numpy(zero_copy_only=False))
    return rows, terms.flatten().to_numpy(zero_copy_only=False), y, weights


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model of ``labels`` (doc_id, toxic) from the texts of ``documents``."""
    rows, places, y, weights = labelled_sample(documents, labels, "toxic")
    if not len(y) or y.min() == y.max():
        mean = float(y.mean()) if len(y) else 0.0
        return FactorizationMachine(np.zeros(0, int), 60 * mean - 30, np.zeros(0), np.zeros((0, 0)))
    return fit(rows, places, y, weights)


def scorer(model: FactorizationMachine, terms: Terms) -> Callable:
    """A column function from text to the model's probability."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        wanted = model.mask()
        found = [sigmoid(model.logits(rows, places, n)) for _, n, rows, places in terms.of(texts, wanted)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, into: str = "score") -> DataFrame:
    """``documents`` with a toxicity from 0 to 1 in column ``into`` (replaced if present)."""
    return documents.withColumn(into, scorer(fit_toxicity(documents, labels), TERMS)(F.col("text")))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that are likelier toxic than not."""
    row = documents.select(F.struct("*").alias("row"), F.col("text"))
    score = scorer(fit_toxicity(documents, labels), TERMS)(F.col("text"))
    return row.withColumn("score", score).where("score < 0.5").select("row.*")


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: held_out, score and predicted; labels of held-out documents are never learnt."""
    scored = score_toxicity(documents.select("doc_id", "text"), labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
