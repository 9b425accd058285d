"""Totals over time, by dimension and by run, on rows whose results are worked out by hand."""

import datetime as dt

import pytest

from tests import rows
from wardstat import jobs, schemas
from wardstat.operators import guidance, indicators, ledger, merge
from wardstat.plans.source_refresh import refresh_from_source
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import StateStore

W1, W2 = dt.date(2026, 12, 20), dt.date(2026, 12, 27)
DAY = dt.date(2026, 12, 1)

# Hospital h: a visit of each type in both weeks, one of them delivered twice. Hospital g: outpatients only.
# A visit without a hospital, and one without a payment.
VISITS = [
    ("a", "h", "d1", "p1", "c1", 1, DAY, DAY, rows.money(100), 1, W1),
    ("b", "h", "d1", "p2", "c1", 2, DAY, DAY, rows.money(10), 0, W1),
    ("c", "h", "d2", "p1", "c2", 1, DAY, dt.date(2026, 12, 3), rows.money(300), 0, W2),
    ("d", "h", "d2", "p2", None, 2, DAY, DAY, rows.money(20), 1, W2),
    ("d", "h", "d2", "p2", None, 2, DAY, DAY, rows.money(20), 1, W2),
    ("e", "g", "d1", "p1", "c1", 2, DAY, DAY, rows.money(50), None, W2),
    ("f", None, "d1", "p1", "c1", 1, DAY, DAY, rows.money(70), 1, W2),
    ("u", "h", "d1", "p1", "c1", 1, DAY, DAY, rows.money(999), 1, W2),
]
PAYMENTS = [(v[0], DAY, rows.money(v[8] / 2), v[10]) for v in VISITS if v[0] != "u"][:4] + [
    ("e", DAY, rows.money(25), W2),
    ("f", DAY, rows.money(35), W2),
]
HISTORY = [("h", 1, rows.money(100), rows.money(60), 1, 2, 1, rows.money(10), rows.money(6), 1, 1)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, data, schema in (
        ("visit_record", VISITS, schemas.VISIT_EXTRACT),
        ("reimbursement", PAYMENTS, schemas.PAYMENT_EXTRACT),
        ("history_totals", HISTORY, schemas.TOTALS),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    for name, lines in (("visit_lines", rows.visit_lines()), ("payment_lines", rows.payment_lines())):
        rows.lines_df(spark, lines).write.parquet(f"{folder}/{name}.parquet")
        later = [(dt.date(2027, 1, 10), line.replace("r0", "s0")) for (line,) in lines]
        spark.createDataFrame(later, "run_date date, line string").write.parquet(f"{folder}/later_{name}.parquet")
    return folder


def test_totals_per_hospital(spark, tables):
    got = {r["hospitalid"]: (r["hcount"], r["havgcost"], r["ocount"], r["oavgcost"]) for r in jobs.indicators_by_hospital(spark, tables).collect()}
    assert got["h"] == (2, 200.0, 3, pytest.approx(50 / 3))
    assert got["g"][:1] + got["g"][2:] == (0, 1, 50.0)


@pytest.mark.parametrize(
    "dimension, expected",
    [("department", {"p1": (3, 1), "p2": (0, 3)}), ("disease", {"d1": (2, 2), "d2": (1, 2)}), ("doctor", {"c1": (2, 2), "c2": (1, 0), None: (0, 2)})],
)
def test_totals_per_dimension(spark, tables, dimension, expected):
    got = getattr(jobs, f"indicators_by_{dimension}")(spark, tables).collect()
    counts = {r[f"{dimension}id"]: (r["hcount"], r["ocount"]) for r in got}
    assert {k: v for k, v in counts.items() if k in expected} == {k: v for k, v in expected.items() if k in counts}
    assert set(expected) - {None} <= set(counts)


def test_weekly_and_running_totals(spark, tables):
    weekly = {(r["hospitalid"], r["batch_date"]): (r["hcount"], r["ocount"]) for r in jobs.weekly_hospital_totals(spark, tables).collect()}
    assert weekly[("h", W1)] == (1, 1) and weekly[("h", W2)] == (1, 2) and weekly[("g", W2)] == (0, 1)
    running = {(r["hospitalid"], r["batch_date"]): r for r in jobs.running_hospital_totals(spark, tables).collect()}
    assert ("h", W1) in running and ("h", W2) in running


def test_refresh_from_source_merges_one_date(spark, tables):
    state = rows.by_key(jobs.refresh_from_source(spark, tables))
    # Week two of h: one inpatient of three days and two deliveries of one outpatient.
    assert state == {"h": (2, rows.money(400), rows.money(210), 1, 5, 3, rows.money(50), rows.money(26), 3, 3)}


def test_refresh_sequence_ignores_the_replay(spark, tables):
    got = jobs.batch_refresh_sequence(spark, tables).collect()
    runs = {n: {r["hospitalid"]: tuple(r)[4:] for r in got if r["run"] == n} for n in (1, 2, 3)}
    assert {(r["run"], r["batch_id"]) for r in got} == {(1, "b1"), (2, "b2"), (3, "b1")}
    assert runs[2] == runs[3] != runs[1]
    assert runs[1]["A"][0] == 2 and runs[2]["A"][0] == 4 and runs[3]["h"][0] == 1


def test_refreshing_every_date_keeps_empty_ids_apart_from_missing_ones(spark, tmp_path):
    day, later = rows.D("2018-07-01"), rows.D("2018-07-08")
    ids = ["", None, "\\N", "A"]
    visits = [(f"{flag}{i}", h, None, "", "c", flag, day, day, rows.money(10), None, day) for i, h in enumerate(ids) for flag in (1, 2)]
    visits += [("", "B", "", None, "c", flag, day, None, None, 1, later) for flag in (1, 2)]
    payments = [(r[0], None, rows.money(4), r[-1]) for r in visits]
    visits, payments = spark.createDataFrame(visits, schemas.VISIT_EXTRACT), spark.createDataFrame(payments, schemas.PAYMENT_EXTRACT)
    store = StateStore(spark, f"{tmp_path}/state", initial=rows.history_df(spark))
    for date in (day, later, day):
        serving = ServingTable(path=f"{tmp_path}/serving")
        state = refresh_from_source(store, visits, payments, f"{tmp_path}/staging", serving, f"{tmp_path}/archive", date)
    ten, four = rows.money(10), rows.money(4)
    one_day = (1, ten, four, None, 1, 1, ten, four, None, 1)
    history = rows.by_key(rows.history_df(spark))
    # Every payment of the repeated empty visit id counts for both of its visits.
    b = (2, None, rows.money(58), 1, None, 2, None, rows.money(13), 2, 2)
    a = (3, rows.money(2010), rows.money(1004), None, 22, 4, rows.money(610), rows.money(304), None, 4)
    assert rows.by_key(state) == {"": one_day, "\\N": one_day, "A": a, "B": b, "Z": history["Z"]}
    assert rows.by_key(merge.rebuild_state(visits, payments, rows.history_df(spark))) == rows.by_key(state)


def test_hospitals_are_ranked_per_disease(spark):
    def visit(i, hospital, flag, cost, recovered, disease="d"):
        return (f"v{i}", hospital, disease, "p", "c", flag, DAY, DAY, cost and rows.money(cost), recovered)

    made = [("X", 1, 30, 1), ("X", 1, 10, 0), ("Y", 1, 10, 1), ("Y", 1, 10, 0), ("Z", 2, 5, 1), ("W", 1, None, None), ("X", 2, 5, 1)]
    made += [("X", 3, 9, 1), (None, 1, 9, 1), ("X", 1, 9, 1, None), ("X", 1, 7, 0, "other")]
    visits = rows.visits_df(spark, [visit(i, *m) for i, m in enumerate(made)])
    payments = rows.payments_df(spark, [(f"v{i}", DAY, rows.money(1)) for i in range(len(made))] * 2)
    got = {(r.diseaseid, r.hospitalid): tuple(r)[2:] for r in indicators.disease_hospital_ranking(visits, payments).collect()}
    assert got == {
        ("d", "Y"): (1, 2, 0.5, 10.0, None, 0, None, None),
        ("d", "X"): (2, 2, 0.5, 20.0, 1, 1, 1.0, 5.0),
        ("d", "W"): (3, 1, 0.0, 0.0, None, 0, None, None),
        ("d", "Z"): (None, 0, None, None, 2, 1, 1.0, 5.0),
        ("other", "X"): (1, 1, 0.0, 7.0, None, 0, None, None),
    }


def test_census_counts_each_visit_once_a_day(spark):
    def stay(i, first, last, batch=W1, cost=1, hospital="X"):
        return (i, hospital, "d", "p", "c", 1, dt.date(2026, 11, first), dt.date(2026, 11, last), rows.money(cost), 1, batch)

    stays = [
        stay("a", 1, 4), stay("b", 3, 6), stay("c", 7, 7),
        stay("d", 10, 12), stay("d", 11, 14, cost=2), stay("d", 11, 11, cost=3),  # one visit in overlapping rows
        stay("e", 1, 30), stay("e", 20, 20, batch=W2),  # the later version counts
        stay("f", 9, 8), stay("g", 9, 9, hospital=None),
    ]
    got = [(r.from_day.day, r.to_day.day, r.patients) for r in guidance.inpatient_census(spark.createDataFrame(stays, schemas.VISIT_EXTRACT)).collect()]
    assert sorted(got) == [(1, 2, 1), (3, 4, 2), (5, 7, 1), (10, 14, 1), (20, 20, 1)]


def test_every_delivered_row_has_an_outcome(spark):
    visits, payments = spark.createDataFrame(VISITS, schemas.VISIT_EXTRACT), spark.createDataFrame(PAYMENTS, schemas.PAYMENT_EXTRACT)
    got = ledger.delivery_ledger(visits, payments).groupBy("batch_date", "kind").sum("rows").collect()
    for kind, sent in (("visit", VISITS), ("payment", PAYMENTS)):
        assert {r[0]: r[2] for r in got if r[1] == kind} == {w: sum(row[-1] == w for row in sent) for w in {row[-1] for row in sent}}


def test_ledger_of_repeated_and_missing_ids(spark):
    def visit(i, hospital, flag, batch=W1):
        return (i, hospital, "d", "p", "c", flag, DAY, DAY, rows.money(10), 1, batch)

    # "twice" is in a complete and in a one-sided hospital, "later" is paid in another extract only.
    visits = [visit("in", "full", 1), visit("out", "full", 2), visit("twice", "half", 1), visit("twice", "full", 1), visit("twice", "full", 1)]
    visits += [visit("half", "half", 1), visit("odd", "full", 3), visit("odd", "full", None), visit("later", "full", 1), visit(None, "full", 1)]
    visits += [visit("none", None, 1), visit("in", "half", 2, W2)]
    paid = [("in", W1), ("out", W1), ("twice", W1), ("twice", W1), ("half", W1), ("odd", W1), ("none", W1), ("later", W2), (None, W1), (None, W1), ("unseen", W2)]
    payments = [(i, DAY, None if i == "half" else rows.money(1), batch) for i, batch in paid]
    got = ledger.delivery_ledger(spark.createDataFrame(visits, schemas.VISIT_EXTRACT), spark.createDataFrame(payments, schemas.PAYMENT_EXTRACT))
    assert {tuple(r)[:3]: (r.rows, int(r.amount)) for r in got.collect()} == {
        (W1, "visit", "merged"): (4, 40),
        (W1, "visit", "one_sided"): (2, 20),
        (W1, "visit", "other_flag"): (2, 20),
        (W1, "visit", "no_hospital"): (1, 10),
        (W1, "visit", "unpaid"): (2, 20),
        (W2, "visit", "unpaid"): (1, 10),
        (W1, "payment", "merged"): (4, 4),
        (W1, "payment", "visit_left_out"): (3, 2),
        (W1, "payment", "no_visit"): (2, 2),
        (W2, "payment", "other_batch"): (1, 1),
        (W2, "payment", "no_visit"): (1, 1),
    }


def test_ledger_reads_each_table_once(spark, tables):
    assert jobs.delivery_ledger(spark, tables)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
