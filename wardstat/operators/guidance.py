"""What patient guidance needs beyond the plain indicators: how full hospitals are, and how hard their cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import money_total, ratio, zero_money
from wardstat.operators.history import latest_visit_versions
from wardstat.operators.totals import paid_visits
from wardstat.schemas import INPATIENT, OUTPATIENT


def inpatient_census(visits: DataFrame) -> DataFrame:
    """Inpatients of each hospital, as periods of days with the same number of patients.

    A stay covers its first and last day. Only the latest version of a visit counts, and a visit with several
    rows there counts once on each day. Stays without a hospital or a date, or that end before they start, are
    left out. Days are never expanded: each stay adds one patient on its first day and takes one after its last.
    """
    usable = (F.col("flag") == INPATIENT) & F.col("hospitalid").isNotNull() & (F.col("endtime") >= F.col("starttime"))
    stays = latest_visit_versions(visits).where(usable)
    stays = stays.groupBy("hospitalid", "recordid", "starttime").agg(F.max("endtime").alias("endtime"))
    # What earlier rows of the same visit cover already is cut off.
    earlier = Window.partitionBy("hospitalid", "recordid").orderBy("starttime").rowsBetween(Window.unboundedPreceding, -1)
    first = F.greatest("starttime", F.date_add(F.max("endtime").over(earlier), 1))
    stays = stays.select("hospitalid", first.alias("first"), "endtime").where("first <= endtime")
    steps = F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("endtime", 1).alias("day"), F.lit(-1).alias("step")),
    ))
    changes = stays.select("hospitalid", steps.alias("change")).groupBy("hospitalid", F.col("change.day").alias("from_day"))
    changes = changes.agg(F.sum("change.step").alias("step")).where("step <> 0")
    # One row per hospital and day is left, however many patients there are.
    days = Window.partitionBy("hospitalid").orderBy("from_day")
    return changes.select(
        "hospitalid",
        "from_day",
        F.date_sub(F.lead("from_day").over(days), 1).alias("to_day"),
        F.sum("step").over(days).alias("patients"),
    ).where("patients > 0")


def case_mix_indicators(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Recoveries and cost of each hospital beside what its diseases lead one to expect, by visit type.

    A paid visit is expected to recover, and to cost, what visits of its disease and type do on average in all
    hospitals. Missing values count neither as observed nor as expected. A missing disease is one disease.
    """
    treated = visits.where(F.col("flag").isin(INPATIENT, OUTPATIENT))
    cells = paid_visits(treated, payments).groupBy("hospitalid", "flag", "diseaseid").agg(
        F.count("*").alias("visits"),
        F.count("isrecovery").alias("known"),
        F.sum("isrecovery").alias("recoveries"),
        F.count("allcost").alias("priced"),
        money_total(F.sum("allcost")).alias("cost"),
    )
    alike = Window.partitionBy("diseaseid", "flag")  # one row per hospital

    def expected(total: str, count: str) -> Column:
        return F.col(count) * ratio(F.sum(total).over(alike), F.sum(count).over(alike))

    cells = cells.withColumns({"expected_recoveries": expected("recoveries", "known"), "expected_cost": expected("cost", "priced")})
    sums = cells.groupBy("hospitalid", "flag").agg(
        F.sum("visits").alias("visits"),
        F.coalesce(F.sum("recoveries"), F.lit(0)).cast(T.LongType()).alias("recoveries"),
        F.coalesce(F.sum("expected_recoveries"), F.lit(0.0)).alias("expected_recoveries"),
        money_total(F.coalesce(F.sum("cost"), zero_money())).alias("cost"),
        F.coalesce(F.sum("expected_cost"), F.lit(0.0)).alias("expected_cost"),
    )
    return sums.select(
        "hospitalid", "flag", "visits", "recoveries", "expected_recoveries", ratio("recoveries", "expected_recoveries").alias("recovery_ratio"),
        "cost", "expected_cost", ratio("cost", "expected_cost").alias("cost_ratio"),
    )
