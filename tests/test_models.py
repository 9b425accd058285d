"""Models: the recovery classifier beats its baseline, the others are well formed."""

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from wardstat import jobs
from wardstat.tables import read_table


def test_recovery_classifier_meets_its_bar(spark, sf001):
    visits = read_table(spark, sf001, "visit_record").filter(
        F.col("flag").isin(1, 2) & F.col("isrecovery").isin(0, 1)
    )
    test = visits.filter(F.col("batch_date") >= "2026-07-01")
    train = visits.filter(F.col("batch_date") < "2026-07-01")
    rates = {r["flag"]: r["r"] for r in train.groupBy("flag").agg(F.avg("isrecovery").alias("r")).collect()}
    labels = test.select("isrecovery", "flag").collect()
    baseline = -sum(
        math.log(rates[r["flag"]]) if r["isrecovery"] else math.log(1 - rates[r["flag"]]) for r in labels
    ) / len(labels)
    pred = jobs.recovery_classifier(spark, sf001)
    scored = test.select("recordid", "batch_date", "isrecovery").join(
        pred.dropDuplicates(["recordid", "batch_date"]), ["recordid", "batch_date"]
    ).collect()
    assert pred.count() == test.count()
    assert all(0.0 <= r["p_recovery"] <= 1.0 for r in scored)
    loss = -sum(
        math.log(max(r["p_recovery"], 1e-15)) if r["isrecovery"] else math.log(max(1 - r["p_recovery"], 1e-15))
        for r in scored
    ) / len(scored)
    assert loss <= baseline + 0.005


def test_cost_regression_beats_the_mean(spark, sf001):
    pred = jobs.cost_regression(spark, sf001).filter(F.col("allcost") > 0)
    stats = pred.select(
        F.avg(F.pow(F.log1p(F.col("allcost").cast("double")) - F.log1p("predicted_cost"), 2)).alias("model"),
        F.variance(F.log1p(F.col("allcost").cast("double"))).alias("spread"),
    ).first()
    assert stats["model"] < stats["spread"]


def test_segments_cover_hospitals(spark, sf001):
    seg = jobs.hospital_segments(spark, sf001).collect()
    assert seg and all(0 <= r["segment"] < 4 for r in seg)
    assert len({r["hospitalid"] for r in seg}) == len(seg)
    assert len({r["segment"] for r in seg}) > 1


def test_forecast_matches_least_squares(spark, sf001):
    fc = jobs.weekly_volume_forecast(spark, sf001).collect()
    assert fc and all(r["visits_forecast"] >= 0 and r["cost_forecast"] >= 0 for r in fc)
    _, last = duckdb_rows(sf001, "SELECT max(batch_date) FROM visit_record")
    last = last[0][0]
    _, dates = duckdb_rows(sf001, "SELECT DISTINCT batch_date FROM visit_record")
    _, hospitals = duckdb_rows(sf001, "SELECT count(DISTINCT hospitalid) FROM visit_record")
    assert len({r["hospitalid"] for r in fc}) == hospitals[0][0]
    hot = max({r["hospitalid"] for r in fc}, key=lambda h: sum(r["visits_forecast"] for r in fc if r["hospitalid"] == h))
    _, counts = duckdb_rows(
        sf001,
        f"SELECT batch_date, count(*) FROM visit_record WHERE hospitalid = '{hot}' GROUP BY 1",
    )
    per_date = dict(counts)
    xs = [(d - last).days / 7 for (d,) in dates]
    ys = [per_date.get(d, 0) for (d,) in dates]
    ws = [0.5 ** (-x / 13) for x in xs]
    mx, my = (sum(w * v for w, v in zip(ws, vs)) / sum(ws) for vs in (xs, ys))
    b = sum(w * (x - mx) * (y - my) for w, x, y in zip(ws, xs, ys)) / sum(w * (x - mx) ** 2 for w, x in zip(ws, xs))
    a = my - b * mx
    got = {r["step"]: r["visits_forecast"] for r in fc if r["hospitalid"] == hot}
    for step, value in got.items():
        assert value == pytest.approx(max(a + b * step, 0.0), rel=1e-6, abs=1e-6)
