"""Visits and payments stored by id: same rows, no shuffle under the join, rebuilding adds nothing."""

from collections import Counter

import pytest

from tests import rows
from wardstat import jobs
from wardstat.operators.totals import paid_visits
from wardstat.sources.visit_store import VisitStore


def _counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_join_of_stored_tables_moves_no_rows(spark, tmp_path, no_broadcast):
    # Ids that differ in case or spaces only, a missing one, and enough others that none is frequent.
    made = [(f"v{i}", *rows.VISITS[0][1:]) for i in range(3000)]
    made += [("V1", *rows.VISITS[0][1:]), (" v1", *rows.VISITS[0][1:]), (None, *rows.VISITS[0][1:])]
    visits = rows.visits_df(spark, made)
    payments = rows.payments_df(spark, [(v[0], None, rows.money(i)) for i, v in enumerate(made) if i % 3] * 2)
    store = VisitStore(spark, str(tmp_path), "joined", 4)
    for _ in range(2):
        store.build(visits, payments)
        assert _counted(store.visits()) == _counted(visits) and _counted(store.payments()) == _counted(payments)
    joined = store.paid_visits()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "Exchange" in paid_visits(visits, payments)._jdf.queryExecution().executedPlan().toString()
    assert _counted(joined) == _counted(paid_visits(visits, payments).select(*joined.columns))


def test_stored_history_gives_the_paid_visits(spark, odd):
    got = jobs.paid_visit_store(spark, odd)
    want = paid_visits(jobs._visits(spark, odd), jobs._payments(spark, odd))
    assert got.columns == [*jobs._visits(spark, odd).columns, "allrecost"]
    assert _counted(got) == _counted(want.select(*got.columns))


def test_frequent_ids_are_searched_once(spark, tmp_path):
    visits = rows.visits_df(spark, [(i, *rows.VISITS[0][1:]) for i in ["often"] * 50 + [None] * 2 + [f"v{i}" for i in range(2000)]])
    payments = rows.payments_df(spark, [(i, None, rows.money(2)) for i in ("often", "often", "v1", "v1", "v2", None)])
    store = VisitStore(spark, str(tmp_path), "searched", 4)
    store.build(visits, payments)
    spark.sparkContext.setJobGroup("after-build", "plan the paid visits")
    joined = store.paid_visits()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("after-build")
    found = _counted(joined.select("recordid", "allrecost"))
    assert found == {("often", rows.money(4)): 50, ("v1", rows.money(4)): 1, ("v2", rows.money(2)): 1}
    # Another process finds the tables by name, and the frequent ids by itself.
    assert _counted(VisitStore(spark, str(tmp_path), "searched", 4).paid_visits()) == _counted(joined)
