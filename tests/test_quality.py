"""Quality checks on hand-built rows that hit every rule (all values made up for the tests)."""

import datetime as dt

from tests import rows
from wardstat import schemas
from wardstat.operators import quality


def test_every_state_rule(spark):
    m = rows.money
    state = spark.createDataFrame(
        [
            ("H1", 1, m(10), m(5), 0, 3, 2, m(4), m(2), 1, 2),  # clean
            ("H2", 1, None, m(5), 0, 3, 2, m(4), m(2), 1, 2),  # null measure
            ("H3", 1, m(-1), m(5), 0, 3, 2, m(4), m(2), 1, 2),  # negative
            ("H4", 1, m(10), m(5), 2, 3, 2, m(4), m(2), 3, 2),  # recoveries above visits
            ("H5", 1, m(10), m(5), 0, 3, 2, m(4), m(2), 1, 5),  # outpatient days differ from visits
            ("H6", 0, m(10), m(0), 0, 0, 0, m(4), m(2), 0, 0),  # cost without visits
            ("XX", 1, m(10), m(5), 0, 3, 2, m(4), m(2), 1, 2),  # not in the list
            ("H7", 1, m(10), m(5), 0, 3, 2, m(4), m(2), 1, 2),  # stored twice
            ("H7", 1, m(10), m(5), 0, 3, 2, m(4), m(2), 1, 2),
        ],
        schemas.TOTALS,
    )
    listed = spark.createDataFrame([(h,) for h in ["H1", "H2", "H3", "H4", "H5", "H6", "H7", ""]], "id string")
    got = {(r["hospitalid"], r["rule"]) for r in quality.validate_state(state, listed).collect()}
    assert got == {
        ("H2", "null_measure"),
        ("H3", "negative"),
        ("H4", "recovery_exceeds_count"),
        ("H5", "oday_mismatch"),
        ("H6", "cost_without_visits"),
        ("XX", "unknown_hospital"),
        ("H7", "duplicate_key"),
    }


def test_near_match_ignores_case_and_surrounding_white_space(spark):
    visits = spark.createDataFrame(
        [(f"v{i}", h) for i, h in enumerate(["HSP1", "hsp1", " HSP1", "HSP1\t", "HSP 1", "hsp2", "zzz", None])],
        "recordid string, hospitalid string",
    )
    listed = spark.createDataFrame([("HSP1",), ("HSP1 ",), ("",), ("HSP2",)], "id string")
    got = {(r["hospitalid"], r["list_id"], r["rows"]) for r in quality.near_match_hospital_ids(visits, listed).collect()}
    assert got == {
        ("hsp1", "HSP1", 1),
        ("hsp1", "HSP1 ", 1),
        (" HSP1", "HSP1", 1),
        (" HSP1", "HSP1 ", 1),
        ("HSP1\t", "HSP1", 1),
        ("HSP1\t", "HSP1 ", 1),
        ("hsp2", "HSP2", 1),
    }


def test_stay_anomaly_precedence(spark):
    d = dt.date
    visits = spark.createDataFrame(
        [
            ("a", "H", 1, None, None, rows.money(1), 1, d(2020, 1, 5)),
            ("b", "H", 1, d(2020, 1, 1), None, rows.money(1), 1, d(2020, 1, 5)),
            ("c", "H", 1, d(2020, 1, 3), d(2020, 1, 1), rows.money(1), 1, d(2020, 1, 5)),
            ("d", "H", 1, d(2020, 1, 1), d(2020, 1, 1), rows.money(1), 1, d(2020, 1, 5)),
        ],
        "recordid string, hospitalid string, flag int, starttime date, endtime date, allcost decimal(18,2), "
        "isrecovery int, batch_date date",
    )
    got = {r["recordid"]: r["issue"] for r in quality.stay_anomalies(visits).collect()}
    assert got == {"a": "missing_start", "b": "missing_end", "c": "reversed"}


def test_unknown_ids_compare_exactly(spark):
    visits = spark.createDataFrame(
        [
            ("v1", "H1", "D1", "P1", "C1"),
            ("v2", "", "D1", "P1", "C1"),
            ("v3", "h1", "D1 ", "P1", None),
            ("v4", "H1", "Dé", "P1", "C1"),
            ("v5", "h1", "D1", "P1", "C1"),
        ],
        "recordid string, hospitalid string, diseaseid string, departmentid string, doctorid string",
    )
    lists = {
        "hospital": spark.createDataFrame([("H1",), ("",)], "id string"),
        "disease": spark.createDataFrame([("D1",)], "id string"),
        "department": spark.createDataFrame([("P1",)], "id string"),
        "doctor": spark.createDataFrame([("C1",)], "id string"),
    }
    got = {(r["kind"], r["id"], r["rows"]) for r in quality.unknown_reference_ids(visits, lists).collect()}
    assert got == {("hospital", "h1", 2), ("disease", "D1 ", 1), ("disease", "Dé", 1)}


def test_near_match_strips_unicode_white_space(spark):
    visits = spark.createDataFrame([("\u00a0H1\u3000",)], "hospitalid string")
    listed = spark.createDataFrame([("H1",)], "id string")
    assert [r["list_id"] for r in quality.near_match_hospital_ids(visits, listed).collect()] == ["H1"]


def test_corrections_are_found_in_one_shuffle_and_for_frequent_ids(spark):
    def visit(i, cost, week=1, doctor="c"):
        return (i, "h", "d", "p", doctor, 1, None, None, cost and rows.money(cost), 1, dt.date(2026, 12, week))

    made = [visit("same", 5)] * 3 + [visit("later", 5), visit("later", 5, 8)] + [visit("cost", 5), visit("cost", 6), visit("cost", 6)]
    made += [visit("null", None), visit("null", 5, 2), visit("nulls", None), visit("nulls", None, 1, None), visit(None, 5), visit(None, 5, 3)]
    made += [visit("", 5), visit(" ", 5)]
    first, second, third, eighth = (dt.date(2026, 12, day) for day in (1, 2, 3, 8))
    want = {
        ("later", 2, first, eighth, False),
        ("cost", 2, first, first, True),
        ("null", 2, first, second, True),
        ("nulls", 2, first, first, False),
        (None, 2, first, third, False),
    }
    others = [visit(f"v{i}", 5) for i in range(4000)]
    got = quality.visit_corrections(spark.createDataFrame(made + others, schemas.VISIT_EXTRACT))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    often = [visit("often", i % 20 + 1, i % 7 + 1) for i in range(280)] + [visit("repeated", 5)] * 50
    got = quality.visit_corrections(spark.createDataFrame(made + others + often, schemas.VISIT_EXTRACT))
    want.add(("often", 140, first, dt.date(2026, 12, 7), True))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
