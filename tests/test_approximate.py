"""Sketch-based queries stay within their stated error against exact answers."""

import math

import pytest

from tests.oracle import duckdb_rows
from wardstat import jobs
from wardstat.operators import profile


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_doctors(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["hospitalid"]: r["doctors"] for r in jobs.approx_distinct_doctors(spark, tables).collect()}
    _, exact = duckdb_rows(tables, "SELECT hospitalid, count(DISTINCT doctorid) FROM visit_record GROUP BY 1")
    assert len(got) == len(exact)
    for h, n in exact:
        if n < 100:
            assert got[h] == n
        else:
            assert abs(got[h] - n) <= round(0.05 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cost_quantiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r["hospitalid"], r["flag"]): r for r in jobs.approx_cost_quantiles(spark, tables).collect()}
    _, groups = duckdb_rows(
        tables,
        "SELECT hospitalid, flag, list(allcost ORDER BY allcost) FROM visit_record WHERE allcost IS NOT NULL GROUP BY 1, 2",
    )
    assert len(got) == len(groups)
    for h, f, values in groups:
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[(h, f)][name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (h, f, name)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_diseases(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["diseaseid"]: r["visits"] for r in jobs.approx_top_diseases(spark, tables).collect()}
    _, exact = duckdb_rows(
        tables, "SELECT diseaseid, count(*) FROM visit_record WHERE diseaseid IS NOT NULL GROUP BY 1 ORDER BY 2 DESC"
    )
    total = sum(c for _, c in exact)
    counts = dict(exact)
    assert 0 < len(got) <= 20
    for d, v in got.items():
        assert abs(v - counts[d]) <= 0.001 * total
    twentieth = exact[min(19, len(exact) - 1)][1]
    for d, c in exact:
        if c > twentieth + 0.002 * total:
            assert d in got


def test_sampled_indicators_estimate_the_full_ones(spark, sf001):
    full = {r["hospitalid"]: r for r in jobs.indicators_by_hospital(spark, sf001).collect()}
    est = jobs.sampled_hospital_indicators(spark, sf001).collect()
    assert est and all(r["hospitalid"] in full for r in est)
    big = [r for r in est if full[r["hospitalid"]]["ocount"] >= 500]
    for r in big:
        f = full[r["hospitalid"]]
        assert abs(r["ocount"] - f["ocount"]) <= 0.5 * f["ocount"]
        assert abs(r["oavgfinproportion"] - f["oavgfinproportion"]) <= 0.2


def test_an_empty_doctor_id_counts(spark):
    visits = spark.createDataFrame([("h", ""), ("h", "C1"), ("h", None)], "hospitalid string, doctorid string")
    assert profile.approx_distinct_doctors(visits).first()["doctors"] == 2
