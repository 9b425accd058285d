"""Per-visit payment totals and per-hospital inpatient and outpatient totals.

The chain of the analytics job:

    payments --sum per visit--> visit_reimbursed_totals --inner join visits--> paid_visits
    paid_visits --one conditional aggregate--> single_pass_totals | today_totals

Payments are summed per visit *before* the join, so a visit's cost is never
repeated once per payment.  All aggregates are partial/final hash aggregates,
so a hot hospital is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import money_total, stay_days, zero_money
from wardstat.operators.skew import spread_join
from wardstat.schemas import INPATIENT, MEASURES, OUTPATIENT


def visit_reimbursed_totals(payments: DataFrame, keys: Sequence[str] = ("recordid",)) -> DataFrame:
    """``allrecost``: the exact decimal sum of ``recost`` per visit id (and extra keys)."""
    return payments.groupBy(*keys).agg(money_total(F.sum("recost")).alias("allrecost"))


def paid_visits(
    visits: DataFrame,
    payments: DataFrame,
    keys: Sequence[str] = ("recordid",),
    probe_from: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Each visit row joined to its payment total; visits without payment are dropped.

    ``keys`` defaults to the visit id; per-extract totals pass
    ``("recordid", "batch_date")`` so payments count only within their extract.
    A visit id repeated on a large share of rows is joined by broadcast;
    ``probe_from`` may give a cheaper table of the visits' ids to find such ids, or ``hot`` the ids themselves.
    """
    # Totals per visit are as many as the visits. A broadcast of each extract's would send the whole history through the driver.
    paid = visit_reimbursed_totals(payments, keys).hint("merge")
    return spread_join(visits, paid, list(keys), "inner", probe="recordid", probe_from=probe_from, hot=hot)


def _is(flag: int) -> Column:
    return F.col("flag") == F.lit(flag)


def _long(c: Column) -> Column:
    return c.cast(T.LongType())


def single_pass_measures() -> list[Column]:
    """The ten measures in one conditional pass; a side without rows gives zeros.

    Rows of other visit types count 0 toward every sum, so a sum is NULL only
    when every row of the group is of that type with the value missing.
    """
    h, o = _is(INPATIENT), _is(OUTPATIENT)
    return [
        F.count_if(h).alias("hcount"),
        money_total(F.sum(F.when(h, F.col("allcost")).otherwise(zero_money()))).alias("hcost"),
        money_total(F.sum(F.when(h, F.col("allrecost")).otherwise(zero_money()))).alias("hreimburse"),
        _long(F.sum(F.when(h, F.col("isrecovery")).otherwise(F.lit(0)))).alias("hrecovery"),
        _long(F.sum(F.when(h, stay_days()).otherwise(F.lit(0)))).alias("hday"),
        F.count_if(o).alias("ocount"),
        money_total(F.sum(F.when(o, F.col("allcost")).otherwise(zero_money()))).alias("ocost"),
        money_total(F.sum(F.when(o, F.col("allrecost")).otherwise(zero_money()))).alias("oreimburse"),
        _long(F.sum(F.when(o, F.col("isrecovery")).otherwise(F.lit(0)))).alias("orecovery"),
        F.count_if(o).alias("oday"),
    ]


def single_pass_columns() -> list[str]:
    return list(MEASURES)


def single_pass_totals(paid: DataFrame, keys: Sequence[str] = ("hospitalid",)) -> DataFrame:
    """Totals per group in one pass, keeping groups that lack a visit type."""
    return paid.groupBy(*keys).agg(*single_pass_measures())


def inpatient_totals(paid: DataFrame, keys: Sequence[str] = ("hospitalid",)) -> DataFrame:
    """Inpatient visits, cost, reimbursement, recoveries and stay days per group."""
    return (
        paid.filter(_is(INPATIENT))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hcount"),
            money_total(F.sum("allcost")).alias("hcost"),
            money_total(F.sum("allrecost")).alias("hreimburse"),
            _long(F.sum("isrecovery")).alias("hrecovery"),
            _long(F.sum(stay_days())).alias("hday"),
        )
    )


def outpatient_totals(paid: DataFrame, keys: Sequence[str] = ("hospitalid",)) -> DataFrame:
    """Outpatient visits, cost, reimbursement and recoveries; one visit day per visit."""
    return (
        paid.filter(_is(OUTPATIENT))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("ocount"),
            money_total(F.sum("allcost")).alias("ocost"),
            money_total(F.sum("allrecost")).alias("oreimburse"),
            _long(F.sum("isrecovery")).alias("orecovery"),
            F.count(F.lit(1)).alias("oday"),
        )
    )


def today_totals_joined(paid: DataFrame) -> DataFrame:
    """Hospitals with both paid visit types: inpatient and outpatient totals joined.

    The literal two-aggregate form; :func:`today_totals` computes the same
    rows in one pass and is what the jobs use.
    """
    return inpatient_totals(paid).join(outpatient_totals(paid), "hospitalid", "inner").select(
        "hospitalid", *MEASURES
    )


def today_totals(paid: DataFrame, keys: Sequence[str] = ("hospitalid",)) -> DataFrame:
    """Per-hospital totals for hospitals with both inpatient and outpatient paid visits.

    One aggregate with conditional sums (no zero default, so a side's sum is
    over that side's rows only), then keep groups with a non-NULL key and rows
    of both types.  Equal to joining the inpatient and outpatient totals, with
    one shuffle instead of three.
    """
    h, o = _is(INPATIENT), _is(OUTPATIENT)
    agg = paid.groupBy(*keys).agg(
        F.count_if(h).alias("hcount"),
        money_total(F.sum(F.when(h, F.col("allcost")))).alias("hcost"),
        money_total(F.sum(F.when(h, F.col("allrecost")))).alias("hreimburse"),
        _long(F.sum(F.when(h, F.col("isrecovery")))).alias("hrecovery"),
        _long(F.sum(F.when(h, stay_days()))).alias("hday"),
        F.count_if(o).alias("ocount"),
        money_total(F.sum(F.when(o, F.col("allcost")))).alias("ocost"),
        money_total(F.sum(F.when(o, F.col("allrecost")))).alias("oreimburse"),
        _long(F.sum(F.when(o, F.col("isrecovery")))).alias("orecovery"),
        F.count_if(o).alias("oday"),
    )
    keep = (F.col("hcount") > 0) & (F.col("ocount") > 0)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    return agg.filter(keep)


def weekly_paid_visits(visits: DataFrame, payments: DataFrame, hot: list | None = None) -> DataFrame:
    """Visit rows joined to the payments of the same extract only."""
    return paid_visits(visits, payments, ("recordid", "batch_date"), hot=hot)


def weekly_hospital_totals(visits: DataFrame, payments: DataFrame, hot: list | None = None) -> DataFrame:
    """Per extract and hospital, the one-pass totals over payments of that extract."""
    return single_pass_totals(weekly_paid_visits(visits, payments, hot), ("batch_date", "hospitalid"))


def weekly_today_totals(visits: DataFrame, payments: DataFrame, hot: list | None = None) -> DataFrame:
    """Per extract, the merge input of that extract (hospitals with both types paid)."""
    return today_totals(weekly_paid_visits(visits, payments, hot), ("batch_date", "hospitalid"))
