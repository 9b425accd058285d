"""Where every delivered row went: into the cumulative totals, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import money_total, zero_money
from wardstat.schemas import INPATIENT, OUTPATIENT


def delivery_ledger(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows and amounts of each extract by kind (visit or payment) and outcome.

    Visits are ``merged``, or else ``unpaid`` in their extract, have ``no_hospital``, an ``other_flag``, or a
    hospital that lacks paid visits of one type in the extract (``one_sided``). Payments are ``merged`` with a
    visit of their extract, or have ``no_visit``, one in an ``other_batch``, or a ``visit_left_out``.

    Visits and payments go through as one table, so each is read once and dealt by visit id once.
    They are summed before that, so a very frequent id has at most a row per extract, hospital and flag.
    """
    is_visit, typed = F.col("kind") == "visit", F.col("flag").isin(INPATIENT, OUTPATIENT)
    rows = visits.select("recordid", "batch_date", F.lit("visit").alias("kind"), "hospitalid", "flag", F.col("allcost").alias("amount"))
    received = payments.select("recordid", "batch_date", F.lit("payment").alias("kind"), F.col("recost").alias("amount"))
    rows = rows.unionByName(received, allowMissingColumns=True).groupBy("recordid", "batch_date", "kind", "hospitalid", "flag")
    rows = rows.agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))

    # What the other rows of the visit id say. Missing ids and dates match nothing. One sort serves both windows.
    of_id = Window.partitionBy("recordid").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_extract = Window.partitionBy("recordid", "batch_date")
    dated_id = F.col("recordid").isNotNull() & F.col("batch_date").isNotNull()
    rows = rows.withColumn("delivered", F.col("recordid").isNotNull() & F.bool_or(is_visit).over(of_id)).withColumns(
        {
            "matched": dated_id & F.bool_or(is_visit).over(of_extract) & F.bool_or(~is_visit).over(of_extract),
            "hospitals": F.collect_set(F.when(typed, F.col("hospitalid"))).over(of_extract),
        }
    )
    outcome = (
        F.when(is_visit & ~F.col("matched"), "unpaid")
        .when(is_visit & F.col("hospitalid").isNull(), "no_hospital")
        .when(is_visit & ~F.coalesce(typed, F.lit(False)), "other_flag")
        .when(~F.col("delivered"), "no_visit")
        .when(~F.col("matched"), "other_batch")
    )
    rows = rows.withColumn("outcome", outcome)

    # The rest is merged if its hospital, or one of a payment's hospitals, has paid visits of both types.
    # It is first summed by hospital, which leaves few rows.
    undecided = F.col("outcome").isNull()
    flag = F.when(undecided & is_visit, F.col("flag")).alias("flag")
    hospitals = F.when(undecided, F.when(is_visit, F.array("hospitalid")).otherwise(F.col("hospitals"))).alias("hospitals")
    rows = rows.groupBy("batch_date", "kind", "outcome", flag, hospitals).agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    of_hospital = Window.partitionBy("batch_date", "hospitalid")
    complete = F.bool_or(F.col("flag") == INPATIENT).over(of_hospital) & F.bool_or(F.col("flag") == OUTPATIENT).over(of_hospital)
    rows = rows.withColumn("hospitalid", F.explode_outer("hospitals")).withColumn("complete", complete)
    rows = rows.groupBy("batch_date", "kind", "outcome", "flag", "hospitals").agg(
        F.any_value("rows").alias("rows"), F.any_value("amount").alias("amount"), F.bool_or("complete").alias("complete")
    )
    left_out = F.when(is_visit, "one_sided").otherwise("visit_left_out")
    outcome = F.coalesce("outcome", F.when(F.col("complete"), "merged").otherwise(left_out))
    return rows.groupBy("batch_date", "kind", outcome.alias("outcome")).agg(
        F.sum("rows").alias("rows"), money_total(F.coalesce(F.sum("amount"), zero_money())).alias("amount")
    )
