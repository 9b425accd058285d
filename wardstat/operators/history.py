"""Operators over the weekly extract logs: running and rolling totals, versions.

Window functions here run over per-(hospital, extract) aggregates, never over
raw visit rows, so a window partition holds at most one row per extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import money_total, ratio, stay_days
from wardstat.operators.skew import spread_join
from wardstat.schemas import MEASURES, TOTALS


def running_hospital_totals(weekly: DataFrame) -> DataFrame:
    """Cumulative measures per hospital after each extract (NULLs skipped)."""
    w = (
        Window.partitionBy("hospitalid")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly.select(
        "batch_date",
        "hospitalid",
        *[F.sum(m).over(w).cast(TOTALS[m].dataType).alias(m) for m in MEASURES],
    )


def rolling_weekly_reimbursement(visits: DataFrame, payments: DataFrame, days: int = 21) -> DataFrame:
    """Reimbursed amount per hospital and extract, with a sum over the last four extract weeks.

    Payments are summed per (visit, extract) before they meet the visit table,
    and the window runs over one row per (hospital, extract).
    """
    pairs = (
        visits.filter(F.col("recordid").isNotNull() & F.col("hospitalid").isNotNull())
        .select("recordid", "hospitalid")
        .distinct()
    )
    per_visit = (
        payments.filter(F.col("recordid").isNotNull())
        .groupBy("recordid", "batch_date")
        .agg(F.sum("recost").alias("_amount"))
    )
    weekly = (
        spread_join(per_visit, pairs, ["recordid"], probe_from=payments)
        .groupBy("hospitalid", "batch_date")
        .agg(money_total(F.sum("_amount")).alias("amount"))
    )
    w = Window.partitionBy("hospitalid").orderBy(F.unix_date("batch_date")).rangeBetween(-days, 0)
    return weekly.select(
        "hospitalid", "batch_date", "amount", money_total(F.sum("amount").over(w)).alias("rolling_4w")
    )


def reimbursed_share_change(weekly: DataFrame) -> DataFrame:
    """Each hospital's reimbursed share of cost per extract and its change since the previous one."""
    share = ratio(
        F.col("hreimburse") + F.col("oreimburse"), F.col("hcost") + F.col("ocost")
    )
    w = Window.partitionBy("hospitalid").orderBy("batch_date")
    shares = weekly.filter(F.col("hospitalid").isNotNull()).select("hospitalid", "batch_date", share.alias("share"))
    return shares.withColumn("prev_share", F.lag("share").over(w)).withColumn(
        "change", F.col("share") - F.col("prev_share")
    )


def latest_visit_versions(visits: DataFrame) -> DataFrame:
    """Current visit table: for each visit id, the distinct rows of its latest extract.

    The latest extract per id comes from an aggregate joined back, rather than
    a window; a visit delivered in very many versions is joined by broadcast,
    so it is not one task.
    """
    distinct = visits.distinct()
    latest = distinct.groupBy("recordid").agg(F.max("batch_date").alias("_latest"))
    return (
        spread_join(distinct, latest, ["recordid"], probe_from=visits)
        .filter(F.col("batch_date") == F.col("_latest"))
        .select(*visits.columns)
    )


def merge_visit_versions(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """The current visit table after new extract rows arrive, touching only their visit ids.

    Equal to :func:`latest_visit_versions` over ``current`` plus ``arriving``
    (given ``current`` is itself such a result).  Ids absent from the new rows
    keep their rows through an anti join, and only the ids present are
    recomputed, so a weekly upsert does not reprocess the whole history.
    """
    ids = arriving.select("recordid").distinct()
    kept = spread_join(current, ids, ["recordid"], "left_anti")
    touched = spread_join(current, ids, ["recordid"], "left_semi").unionByName(arriving.select(*current.columns))
    return kept.unionByName(latest_visit_versions(touched))


def length_of_stay(visits: DataFrame) -> DataFrame:
    """Stay length of every visit row, counting both ends; NULL when a date is missing."""
    return visits.select("recordid", "batch_date", "flag", stay_days().alias("stay_days"))
