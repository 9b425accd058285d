"""Totals, merge and indicators on the hand-computed edge fixture."""

import pytest

from tests import rows
from wardstat.operators import indicators, merge, totals
from wardstat.sources import staged


@pytest.fixture()
def paid(spark):
    return totals.paid_visits(rows.visits_df(spark), rows.payments_df(spark))


def test_paid_visits_sum_payments_before_the_join(paid):
    got = {r["recordid"]: r["allrecost"] for r in paid.collect()}
    assert len(got) == 9 and "r05" not in got
    assert got["r01"] == rows.money(600)
    assert paid.filter("recordid = 'r01'").first()["allcost"] == rows.money(1000)


def test_single_pass_keeps_one_sided_hospitals(paid):
    assert rows.by_key(totals.single_pass_totals(paid)) == rows.SINGLE_PASS


def test_today_totals_needs_both_visit_types(paid):
    got = rows.by_key(totals.today_totals(paid))
    assert got == {k: rows.SINGLE_PASS[k] for k in ("A", "D")}
    literal = rows.by_key(totals.today_totals_joined(paid))
    assert literal == got


def test_hday_null_only_when_all_rows_lack_dates(spark):
    visit_rows = [
        ("x1", "H", None, None, None, 1, None, None, rows.money(5), 1),
        ("x2", "K", None, None, None, 1, None, None, rows.money(5), 1),
        ("x3", "K", None, None, None, 2, rows.D("2020-01-01"), None, rows.money(5), 1),
    ]
    pay = [("x1", None, rows.money(1)), ("x2", None, rows.money(1)), ("x3", None, rows.money(1))]
    paid = totals.paid_visits(rows.visits_df(spark, visit_rows), rows.payments_df(spark, pay))
    got = rows.by_key(totals.single_pass_totals(paid))
    assert got["H"][4] is None
    assert got["K"][4] == 0


def test_merge_matched_new_and_history_only(spark, paid):
    today = merge.conform(totals.today_totals(paid))
    history = rows.history_df(spark)
    merged = merge.merge_totals(today, history)
    assert rows.by_key(merged) == rows.MERGED
    assert set(rows.by_key(merge.matched_history_totals(today, history))) == {"A"}
    assert set(rows.by_key(merge.first_seen_hospitals(today, history))) == {"D"}
    state = rows.by_key(merge.upsert_totals(history, merged))
    assert set(state) == {"A", "B", "D", "Z"}
    assert state["B"] == rows.by_key(history)["B"]


def test_merge_propagates_null_measures(spark, paid):
    today = merge.conform(totals.today_totals(paid))
    hist = list(rows.HISTORY)
    hist[0] = ("A", 2, None) + hist[0][3:]
    merged = rows.by_key(merge.merge_totals(today, rows.history_df(spark, hist)))
    assert merged["A"][1] is None and merged["A"][0] == 4


def test_indicators_are_ratios_of_totals(spark, paid):
    today = merge.conform(totals.today_totals(paid))
    merged = merge.merge_totals(today, rows.history_df(spark))
    got = rows.by_key(indicators.indicators(merged))
    assert got == rows.INDICATORS


def test_rebuild_equals_batch_by_batch_replay(spark):
    from pyspark.sql import functions as F

    visits = rows.visits_df(spark).withColumn(
        "batch_date", F.when(F.col("recordid") <= "r04", F.lit("2018-01-07")).otherwise("2018-01-14").cast("date")
    )
    payments = rows.payments_df(spark).withColumn(
        "batch_date", F.when(F.col("recordid") <= "r04", F.lit("2018-01-07")).otherwise("2018-01-14").cast("date")
    )
    history = rows.history_df(spark)
    closed = rows.by_key(merge.rebuild_state(visits, payments, history))
    state = history
    for day in ("2018-01-07", "2018-01-14"):
        v = visits.filter(F.col("batch_date") == day).drop("batch_date")
        p = payments.filter(F.col("batch_date") == day).drop("batch_date")
        today = merge.conform(totals.today_totals(totals.paid_visits(v, p)))
        state = merge.upsert_totals(state, merge.merge_totals(today, state))
    assert closed == rows.by_key(state)


def test_staged_lines_give_the_same_totals(spark):
    v = staged.parse_visit_lines(rows.lines_df(spark, rows.visit_lines()))
    p = staged.parse_payment_lines(rows.lines_df(spark, rows.payment_lines()))
    assert rows.by_key(totals.single_pass_totals(totals.paid_visits(v, p))) == rows.SINGLE_PASS


def test_row_numbers_are_a_global_order(spark):
    from pyspark.sql import functions as F

    from wardstat.functions.ordering import row_numbers

    df = spark.range(0, 5000, 1, 7).select(F.pmod(F.xxhash64("id"), F.lit(100000)).alias("k"), "id")
    got = row_numbers(df, [F.col("k").desc(), F.col("id")], "pos").collect()
    expected = sorted(((r["k"], r["id"]) for r in got), key=lambda t: (-t[0], t[1]))
    by_pos = {r["pos"]: (r["k"], r["id"]) for r in got}
    assert sorted(by_pos) == list(range(1, 5001))
    assert [by_pos[i + 1] for i in range(5000)] == expected


def test_union_form_equals_one_left_join(spark, paid):
    today = merge.conform(totals.today_totals(paid))
    history = rows.history_df(spark)
    assert rows.by_key(merge.merge_totals_union(today, history)) == rows.by_key(merge.merge_totals(today, history))


def test_first_seen_keeps_not_in_meaning(spark, paid):
    today = merge.conform(totals.today_totals(paid))
    with_null = rows.history_df(spark, rows.HISTORY + [(None,) + rows.HISTORY[0][1:]])
    assert merge.first_seen_hospitals(today, with_null).count() == 0
    assert set(rows.by_key(merge.first_seen_hospitals(today, with_null, null_aware=False))) == {"D"}


def test_one_pass_totals_add_up_over_batches(spark, tmp_path):
    from wardstat.plans import refresh
    from wardstat.sources.sinks import ServingTable
    from wardstat.sources.state import StateStore

    # Valid visits only, each travelling with its payments.
    visits = [r for r in rows.VISITS]
    payments = [p for p in rows.PAYMENTS if p[0] != "r99"]
    first = {"r01", "r02", "r03", "r06"}

    def cut(rs, keep):
        return [r for r in rs if (r[0] in first) == keep]

    split, whole = StateStore(spark, f"{tmp_path}/split"), StateStore(spark, f"{tmp_path}/whole")
    serving = ServingTable(path=f"{tmp_path}/serving")
    for store in (split, whole):
        store.bootstrap(rows.history_df(spark))
    for i, keep in enumerate((True, False)):
        v = rows.lines_df(spark, rows.visit_lines(cut(visits, keep)))
        p = rows.lines_df(spark, rows.payment_lines(cut(payments, keep)))
        refresh.batch_refresh(split, v, p, serving, f"{tmp_path}/a", f"b{i}", "2018-07-01", keep_one_sided=True)
    v, p = rows.lines_df(spark, rows.visit_lines(visits)), rows.lines_df(spark, rows.payment_lines(payments))
    refresh.batch_refresh(whole, v, p, serving, f"{tmp_path}/a", "all", "2018-07-01", keep_one_sided=True)
    assert rows.by_key(split.load()) == rows.by_key(whole.load())
