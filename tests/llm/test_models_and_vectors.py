"""Learnt scores by held-out accuracy, and links of vectors against all pairs; all rows are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardstat.llm.quality import METADATA_TERMS, fit_quality, quality_report
from wardstat.llm.terms import PLACES, fit
from wardstat.llm.toxicity import drop_toxic, toxicity_report
from wardstat.llm.vectors import link_vectors

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1500):
        text, toxic, junk = list(rng.choice(words, 40)), i % 5 == 0, i % 4 == 0
        text += ["nasty", "awful"] if toxic else []
        rows.append((i, " ".join(w + "$$$" if junk else w for w in text), "s", "en"))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(9001, None, None, None), (9002, "", "s", "en")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_held_out_documents(labelled):
    documents, labels = labelled
    got = toxicity_report(documents, labels).join(labels, "doc_id").where("held_out")
    assert got.where("predicted = toxic").count() >= 0.97 * got.count() > 200
    assert toxicity_report(documents, labels).where("score is null").isEmpty()
    assert toxicity_report(documents, labels.limit(0)).where("predicted = 1").isEmpty()
    assert drop_toxic(documents.withColumn("score", F.lit("x")), labels).columns == [*documents.columns, "score"]


def test_few_labels_give_every_document_a_score(spark):
    documents = spark.createDataFrame([(i, f"word{i} of its own", "s", "en") for i in range(12)] + [(99, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(12)], "doc_id long, quality int, toxic int")
    scores = [r.score for r in toxicity_report(documents, labels).collect()]
    assert len(scores) == 13 and all(0 <= s <= 1 for s in scores)


def test_toxicity_that_only_a_pair_of_words_tells(spark):
    rng = np.random.default_rng(8)
    rows, labels = [], []
    for i in range(2500):
        first, second = rng.integers(0, 2, 2).tolist()
        text = [f"w{w}" for w in rng.integers(0, 200, 20)] + ["alpha"] * first + ["omega"] * second
        rows.append((i, " ".join(text), "s", "en"))
        labels.append((i, 1, int(first == second)))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = toxicity_report(spark.createDataFrame(rows, SCHEMA), known).join(known, "doc_id").where("held_out")
    assert got.where("predicted = toxic").count() >= 0.97 * got.count() > 400


def test_quality_of_unseen_documents(labelled):
    documents, labels = labelled
    got = quality_report(documents, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert got.where("kept = (quality = 1)").count() >= 0.95 * got.count() > 400
    assert quality_report(documents, labels.limit(0)).where("not kept").isEmpty()


def test_quality_learns_from_all_unlabelled_documents(spark):
    # The last ids in hash order, after many documents that tell nothing, are the only ones of their source.
    ids = [r["id"] for r in spark.range(1000, 9000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "junk trash spam" if i % 2 else "fine prose here", "s", "en") for i in range(400)]
    rows += [(i, "other words", "s", "en") for i in ids[:-60]] + [(i, "junk trash spam", "rare", "en") for i in ids[-60:]]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    model = fit_quality(spark.createDataFrame(rows, SCHEMA), labels)
    (_, _, _, places), = METADATA_TERMS.of(pa.array(["source=rare"]))
    assert np.isin(places, model.metadata.places).all()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 16))
    x[200:] = x[:200] + rng.normal(size=(200, 16)) * 0.25
    x[390:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [1.0, None]), (904, [])]
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(400)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert got[395]["component_id"] == got[0]["component_id"] == 0


def test_fitting_takes_little_more_memory_than_the_terms():
    rng = np.random.default_rng(0)
    rows = np.repeat(np.arange(1000, dtype=np.int32), 9000)
    places = rng.integers(0, PLACES, len(rows)).astype(np.int32)
    tracemalloc.start()
    fit(rows, places, (np.arange(1000) % 2).astype(float), np.ones(1000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * (rows.nbytes + places.nbytes)
