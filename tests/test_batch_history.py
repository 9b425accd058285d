"""Late payments, withdrawn batches, kept snapshots and indicator changes; hand-built rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import rows
from wardstat import jobs
from wardstat.operators import indicators, merge, totals
from wardstat.plans import refresh
from wardstat.plans.late_payments import CarryingRefresh
from wardstat.plans.withdrawal import RevocableRefresh
from wardstat.sources.sinks import ServingHistory, ServingTable
from wardstat.sources.state import StateStore


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="history-")


def _carrying(spark, work, name):
    store = StateStore(spark, f"{work}/{name}/state", initial=rows.history_df(spark))
    return CarryingRefresh(store, f"{work}/{name}/carried"), ServingTable(path=f"{work}/{name}/serving")


VISITS, PAYMENTS = rows.visit_lines(), rows.payment_lines()
#: A visit without dates, one paid three times, and a visit id that repeats.
VISITS += [("x1\tN\td\tp\tc\t1\t\t\t9\t1",), VISITS[2], ("r11\tA\td\tp\tc\t1\t2018-01-01\t2018-01-03\t10\t0",)]
PAYMENTS += [("x1\t2018-01-01\t5",), ("r03\t2018-02-01\t1",), ("r03\t2018-03-01\t2",)]


def _cut(lines, into, shift):
    return [[line for i, line in enumerate(lines) if (i * 7 + shift) % into == part] for part in range(into)]


def test_how_lines_are_cut_into_batches_changes_nothing(spark, work):
    paid = refresh.batch_totals(rows.lines_df(spark, VISITS), rows.lines_df(spark, PAYMENTS), keep_one_sided=True)
    want = rows.by_key(merge.apply_batch_totals(rows.history_df(spark), paid.fillna(0, ["hday"])).drop("_touched"))
    for into, shift in ((1, 0), (3, 0), (4, 5)):
        plan, serving = _carrying(spark, work, f"cut{into}")
        for i, (v, p) in enumerate(zip(_cut(VISITS, into, shift), _cut(PAYMENTS, into, 2))):
            state = plan.refresh(rows.lines_df(spark, v), rows.lines_df(spark, p), f"b{i}", serving)
        assert rows.by_key(state) == want


def test_replay_and_fatal_batch_leave_the_carried_state_alone(spark, work):
    plan, serving = _carrying(spark, work, "replay")
    visits, payments = rows.lines_df(spark, VISITS), rows.lines_df(spark, PAYMENTS)
    with pytest.raises(refresh.FatalBatchError):
        plan.refresh(visits, rows.lines_df(spark, [("r01\t2018-01-01\tmuch",)]), "b1", serving)
    assert plan.store.versions() == []
    first = rows.by_key(plan.refresh(visits, payments.limit(0), "b1", serving))
    assert first == rows.by_key(rows.history_df(spark))
    paid = rows.by_key(plan.refresh(visits.limit(0), payments, "b2", serving))
    assert set(rows.by_key(serving.read(spark))) == {"A", "B", "C", "D", "E", "N"}
    assert rows.by_key(plan.refresh(visits, payments, "b1", serving)) == first
    assert rows.by_key(plan.store.load()) == paid and len(plan.store.versions()) == 2


def test_states_with_late_payments_match_counting_everything(spark, odd):
    got = jobs.refresh_with_late_payments(spark, odd)
    batches = jobs._batches(spark, odd)
    assert got.select("run_date").distinct().count() == len(batches) == 3
    visits, payments = (spark.createDataFrame([], "line string") for _ in range(2))
    for _, day, v, p in batches:
        visits, payments = visits.unionByName(v.select("line")), payments.unionByName(p.select("line"))
        all_totals = refresh.batch_totals(visits, payments, keep_one_sided=True).fillna(0, ["hday"])
        want = merge.apply_batch_totals(jobs._history(spark, odd), all_totals).drop("_touched")
        assert rows.by_key(got.where(F.col("run_date") == F.lit(str(day)).cast("date")).drop("run_date")) == rows.by_key(want)


def test_withdrawn_batch_leaves_no_trace(spark, work):
    def plan(name):
        return RevocableRefresh(StateStore(spark, f"{work}/{name}", initial=rows.history_df(spark)), f"{work}/{name}-totals")

    lines = rows.lines_df(spark, VISITS), rows.lines_df(spark, PAYMENTS)
    # Only this batch has hospital Q, and it makes A's inpatient days NULL.
    wrong = [("q1\tQ\td\tp\tc\t1\t2018-01-01\t2018-01-01\t5\t1",), ("q2\tQ\td\tp\tc\t2\t2018-01-01\t2018-01-01\t5\t1",)]
    wrong += [("q3\tA\td\tp\tc\t1\t\t2018-01-01\t5\t1",), ("q4\tA\td\tp\tc\t2\t2018-01-01\t2018-01-01\t5\t1",)]
    wrong = rows.lines_df(spark, wrong), rows.lines_df(spark, [(f"q{i}\t2018-01-01\t1",) for i in range(1, 5)])
    serving = ServingTable(path=f"{work}/serving")
    straight, mended = plan("straight"), plan("mended")
    for batch_id in ("b1", "b3"):
        want = rows.by_key(straight.refresh(*lines, batch_id, ServingTable(path=f"{work}/other")))
    mended.refresh(*lines, "b1", serving)
    mended.refresh(*wrong, "b2", serving)
    before = rows.by_key(mended.refresh(*lines, "b3", serving))
    assert "Q" in before and before["A"][4] is None and rows.by_key(serving.read(spark))["A"][4] is None
    assert rows.by_key(mended.withdraw("b2", serving)) == want
    assert rows.by_key(serving.read(spark)) == rows.by_key(indicators.indicators(straight.store.load().where("hospitalid in ('A', 'D')")))
    assert list(mended.counted()) == ["b1", "b3"]
    versions = mended.store.versions()
    assert rows.by_key(mended.withdraw("b2", serving)) == rows.by_key(mended.withdraw("never", serving)) == want
    assert mended.store.versions() == versions
    assert rows.by_key(mended.refresh(*wrong, "b2", serving)) == before
    mended.withdraw("b1", serving), mended.withdraw("b2", serving)
    assert rows.by_key(mended.withdraw("b3", serving)) == rows.by_key(rows.history_df(spark))
    assert serving.read(spark).isEmpty()


def test_withdrawal_equals_refreshing_the_other_batches(spark, odd):
    store = StateStore(spark, tempfile.mkdtemp(prefix="others-"), initial=jobs._history(spark, odd))
    for batch_id, day, v, p in jobs._batches(spark, odd):
        if str(day) != jobs.WITHDRAWN_DATE:
            refresh.commit_batch(store, v, p, batch_id)
    assert rows.by_key(jobs.withdraw_batch(spark, odd)) == rows.by_key(store.load())


def test_snapshots_match_merging_batch_by_batch(spark, odd):
    visits, payments = jobs._visits(spark, odd), jobs._payments(spark, odd)
    days = [r[0] for r in visits.select("batch_date").distinct().orderBy("batch_date").limit(6).collect()]
    weekly = totals.weekly_today_totals(visits, payments).where(F.col("batch_date") <= F.lit(days[-1])).cache()
    after = merge.states_after_batches(jobs._history(spark, odd), weekly)
    state = jobs._history(spark, odd)
    for day in days:
        merged = merge.merge_totals(weekly.where(F.col("batch_date") == F.lit(day)), state)
        assert rows.by_key(after.where(F.col("batch_date") == F.lit(day)).drop("batch_date")) == rows.by_key(merged)
        state = spark.createDataFrame(merge.upsert_totals(state, merged).collect(), state.schema)


def test_publishing_a_snapshot_again_replaces_only_it(spark, work):
    schema = "batch_id string, hospitalid string, hcount long"
    kept = ServingHistory(f"{work}/snapshots")
    kept.publish(spark.createDataFrame([("2024-01-07", "A", 1), ("2024-01-07", "B", 1), ("2024-01-14", "A", 2)], schema))
    frame = spark.createDataFrame([("2024-01-14", "C", 3)], schema)
    kept.publish(frame)
    assert sorted(map(tuple, kept.read(spark, frame.schema).collect())) == [("2024-01-07", "A", 1), ("2024-01-07", "B", 1), ("2024-01-14", "C", 3)]


def test_untouched_hospitals_do_not_drift(spark, odd):
    got = rows.by_key(jobs.hospital_indicator_drift(spark, odd))
    *_, (_, day, v, p) = jobs._batches(spark, odd)
    touched = set(rows.by_key(refresh.batch_totals(v, p)))
    assert isinstance(day, dt.date) and touched and set(got) - touched
    assert all(set(got[h]) <= {0, None} for h in set(got) - touched)
    assert any(got[h][0] > 0 for h in touched & set(got))
    before, now = rows.history_df(spark), rows.history_df(spark, [*rows.HISTORY[:1], ("new", *rows.HISTORY[1][1:])])
    assert rows.by_key(indicators.indicator_changes(now, before))["new"] == (None,) * 11
