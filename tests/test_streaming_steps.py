"""Per-extract streaming steps: results equal batch computations, replays change nothing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import rows
from wardstat import schemas
from wardstat.operators import merge, totals
from wardstat.schemas import TOTALS
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import StateStore
from wardstat.streaming import capture, extracts

D1, D2, D3 = dt.date(2018, 1, 7), dt.date(2018, 1, 14), dt.date(2018, 6, 3)


@pytest.fixture()
def landing(spark, tmp_path):
    first = {"r01", "r02", "r03", "r04", "r06"}
    visits = [r + (D1 if r[0] in first else D2,) for r in rows.VISITS]
    payments = [p + (D1 if p[0] in first else D2,) for p in rows.PAYMENTS]
    # A late payment for r07 inside its window, one far outside it, and a repeated visit row.
    payments += [("r07", D2, rows.money(5), D2 + dt.timedelta(days=56)), ("r07", D2, rows.money(9), D3)]
    visits += [visits[6]]
    v = spark.createDataFrame(visits, schemas.VISIT_EXTRACT)
    p = spark.createDataFrame(payments, schemas.PAYMENT_EXTRACT)
    path = str(tmp_path / "landing")
    days = extracts.land_extracts(v, p, path)
    return path, v, p, days


def test_running_totals_add_up_and_replay_is_a_no_op(spark, tmp_path, landing):
    path, v, p, days = landing
    store = StateStore(spark, str(tmp_path / "totals"), TOTALS)
    for day in days:
        extracts.add_extract(spark, path, store, day)
    before = rows.by_key(extracts.read_hospital_totals(spark, str(tmp_path / "totals")))
    extracts.add_extract(spark, path, store, days[1])
    assert len(store.versions()) == len(days)
    assert rows.by_key(extracts.read_hospital_totals(spark, str(tmp_path / "totals"))) == before
    weekly = totals.weekly_hospital_totals(v, p).groupBy("hospitalid").agg(
        *[F.sum(m).alias(m) for m in schemas.MEASURES]
    )
    assert before == rows.by_key(merge.conform(weekly))


def test_state_merge_equals_rebuild(spark, tmp_path, landing):
    path, v, p, days = landing
    store = StateStore(spark, str(tmp_path / "state"))
    store.bootstrap(rows.history_df(spark))
    serving = ServingTable(path=str(tmp_path / "serving"))
    for day in days:
        extracts.merge_extract(spark, path, store, serving, day)
    published = sorted(map(tuple, serving.read(spark).collect()))
    extracts.merge_extract(spark, path, store, serving, days[0])
    assert sorted(map(tuple, serving.read(spark).collect())) == published
    assert rows.by_key(store.load()) == rows.by_key(merge.rebuild_state(v, p, rows.history_df(spark)))


@pytest.mark.parametrize("per_hospital", [totals.weekly_hospital_totals, totals.weekly_today_totals])
def test_payments_of_an_extract_are_not_gathered_for_a_broadcast(spark, landing, per_hospital):
    path, v, p, days = landing
    result = per_hospital(extracts.landed(spark, path, "visits", days), extracts.landed(spark, path, "payments", days), [])
    result.collect()
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_each_extract_lands_in_one_file(spark, tmp_path, landing):
    path, v, p, days = landing
    extracts.land_extracts(v.repartition(5), p.repartition(5), str(tmp_path / "again"))
    for table in ("visits", "payments"):
        folders = list((tmp_path / "again" / table).glob("batch_date=*"))
        assert folders and all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)


def _captured_by_hand(visits, payments):
    expected = []
    for r in visits:
        hits = [
            q["recost"]
            for q in payments
            if q["recordid"] == r["recordid"] and r["batch_date"] <= q["batch_date"] <= r["batch_date"] + dt.timedelta(days=56)
        ]
        if hits:
            expected.append((r["recordid"], r["hospitalid"], r["batch_date"], r["allcost"], sum(hits, Decimal(0))))
    return sorted(expected)


def test_capture_matches_brute_force(spark, tmp_path, landing):
    path, v, p, days = landing
    for per_trigger in (1, 100):
        work = str(tmp_path / f"capture{per_trigger}")
        for _ in range(2):
            capture.start_payment_capture(spark, path, work, f"{work}-check", per_trigger=per_trigger).awaitTermination()
        got = sorted(map(tuple, capture.read_captured(spark, work).collect()))
        assert got == _captured_by_hand(v.collect(), p.collect())


def test_capture_resumes_and_forgets_closed_windows(spark, tmp_path):
    path, work, weeks = str(tmp_path / "landing"), str(tmp_path / "captured"), 30
    visits = [(f"v{i}", "h1", "d", "p", "c", 1, D1, D1, rows.money(10), 1, D1 + dt.timedelta(weeks=i)) for i in range(weeks)]
    # Each visit is paid at once, on the last day of its window, and one week too late.
    payments = [(v[0], D1, rows.money(1), v[10] + dt.timedelta(days=late)) for v in visits for late in (0, 56, 63)]
    every_visit = spark.createDataFrame(visits, schemas.VISIT_EXTRACT)
    every_payment = spark.createDataFrame(payments, schemas.PAYMENT_EXTRACT)
    for part in (F.col("batch_date") < D3, F.col("batch_date") >= D3):
        extracts.land_extracts(every_visit.where(part), every_payment.where(part), path)
        query = capture.start_payment_capture(spark, path, work, f"{work}-check", per_trigger=4)
        query.awaitTermination()
    got = sorted(map(tuple, capture.read_captured(spark, work).collect()))
    assert got == _captured_by_hand(every_visit.collect(), every_payment.collect())
    assert len(got) == weeks and all(r[4] == 2 for r in got)
    kept = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert kept < (len(visits) + len(payments)) / 2


def _land(spark, path, day, name):
    """One hospital with a paid visit of each type."""
    visits = [(f"{name}{flag}", "h1", "d", "p", "c", flag, day, day, rows.money(10), 1, day) for flag in (1, 2)]
    payments = [(v[0], day, rows.money(4), day) for v in visits]
    extracts.land_extracts(
        spark.createDataFrame(visits, schemas.VISIT_EXTRACT), spark.createDataFrame(payments, schemas.PAYMENT_EXTRACT), path
    )


def test_stream_counts_late_extracts_and_survives_a_new_checkpoint(spark, tmp_path):
    path, totals_root = str(tmp_path / "landing"), str(tmp_path / "totals")

    def run(checkpoint):
        extracts.start_hospital_totals(spark, path, totals_root, str(tmp_path / checkpoint)).awaitTermination()
        return extracts.read_hospital_totals(spark, totals_root).first()["hcount"]

    newest = dt.date(2018, 3, 4)
    _land(spark, path, newest, "a")
    assert run("first") == 1
    _land(spark, path, newest - dt.timedelta(weeks=6), "b")
    assert run("first") == 2
    assert run("fresh") == 2
    _land(spark, path, newest + dt.timedelta(weeks=1), "c")
    assert run("fresh") == 3


def test_state_stream_publishes_the_latest_extract_and_resumes(spark, tmp_path):
    path, day = str(tmp_path / "landing"), dt.date(2018, 3, 4)
    store, serving = StateStore(spark, str(tmp_path / "state")), ServingTable(path=str(tmp_path / "serving"))
    for i in range(2):
        _land(spark, path, day + dt.timedelta(weeks=i), f"v{i}")
        extracts.start_state_upsert(spark, path, store, serving, str(tmp_path / "check")).awaitTermination()
        assert store.load().first()["hcount"] == i + 1
    assert store.committed_batches() == ["extract-2018-03-04", "extract-2018-03-11"]


def test_staged_ingest_reads_each_file_once(spark, tmp_path):
    line = "r\th\td\tp\tc\t1\t2018-01-01\t2018-01-02\t5.00\t1"
    for part in "ab":
        spark.createDataFrame([(line,)], "value string").write.text(str(tmp_path / "staging" / part))
        extracts.start_staged_ingest(
            spark, str(tmp_path / "staging" / "*"), str(tmp_path / "visits"), str(tmp_path / "check")
        ).awaitTermination()
    assert extracts.read_ingested(spark, str(tmp_path / "visits")).count() == 2
