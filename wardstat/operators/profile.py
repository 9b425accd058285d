"""Profiles of the visit history: rankings, distributions, outliers and sketches.

Rankings aggregate first and rank the aggregates; top-k filters on
``row_number`` let Spark keep a partial top-k per partition before the
shuffle.  Approximate answers use mergeable sketches (HLL, quantile
summaries, frequent items), which combine map-side like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import money_total, ratio, stay_days
from wardstat.operators.indicators import indicators
from wardstat.operators.skew import spread_join
from wardstat.operators.totals import paid_visits, single_pass_totals
from wardstat.schemas import MONEY


def top_diseases_per_hospital(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` diseases with the highest total visit cost in each hospital."""
    per_disease = (
        visits.filter(
            F.col("hospitalid").isNotNull() & F.col("diseaseid").isNotNull() & F.col("allcost").isNotNull()
        )
        .groupBy("hospitalid", "diseaseid")
        .agg(F.count(F.lit(1)).alias("visits"), money_total(F.sum("allcost")).alias("total_cost"))
    )
    w = Window.partitionBy("hospitalid").orderBy(
        F.col("total_cost").desc(), F.col("visits").desc(), F.col("diseaseid").asc()
    )
    return (
        per_disease.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("hospitalid", "rank", "diseaseid", "visits", "total_cost")
    )


def doctor_recovery_rank(visits: DataFrame) -> DataFrame:
    """Doctors ranked within their department by inpatient recovery rate, then visits."""
    per_doctor = (
        visits.filter(
            (F.col("flag") == 1)
            & F.col("departmentid").isNotNull()
            & F.col("doctorid").isNotNull()
            & F.col("isrecovery").isNotNull()
        )
        .groupBy("departmentid", "doctorid")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("isrecovery").cast("bigint").alias("recoveries"))
        .withColumn("recovery_rate", ratio("recoveries", "visits"))
    )
    w = Window.partitionBy("departmentid").orderBy(F.col("recovery_rate").desc(), F.col("visits").desc())
    return per_doctor.withColumn("rank", F.rank().over(w).cast("int"))


def length_of_stay_histogram(visits: DataFrame) -> DataFrame:
    """Inpatient visits per hospital and stay length (both ends counted)."""
    return (
        visits.filter(
            (F.col("flag") == 1) & F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
        )
        .groupBy("hospitalid", stay_days().alias("stay_days"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def payment_delay_stats(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Days from discharge to payment over all (visit row, payment) pairs of a visit id.

    The pairs are never built: payments are reduced per visit id to a count,
    the first and last date and the sum of day numbers, which is all the
    count, min, max and mean over pairs need.
    """
    per_visit = (
        payments.filter(F.col("recordid").isNotNull() & F.col("reimbursetime").isNotNull())
        .groupBy("recordid")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.unix_date("reimbursetime")).alias("_first"),
            F.max(F.unix_date("reimbursetime")).alias("_last"),
            F.sum(F.unix_date("reimbursetime").cast("bigint")).alias("_days"),
        )
    )
    ends = visits.filter(F.col("endtime").isNotNull()).select(
        "recordid", "hospitalid", F.unix_date("endtime").cast("bigint").alias("_end")
    )
    pairs = F.sum("_n")
    return (
        spread_join(ends, per_visit, ["recordid"])
        .groupBy("hospitalid")
        .agg(
            pairs.alias("pairs"),
            F.min(F.col("_first") - F.col("_end")).cast("int").alias("min_delay"),
            F.max(F.col("_last") - F.col("_end")).cast("int").alias("max_delay"),
            (F.sum(F.col("_days") - F.col("_n") * F.col("_end")) / pairs).cast("double").alias("mean_delay"),
        )
    )


def cost_outlier_visits(visits: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Visits costing more than ``threshold`` population standard deviations above their group mean.

    Group statistics are an aggregate joined back to the rows, not a window;
    the rows of a hospital holding a large share of visits meet its few
    statistics rows by broadcast, so they are not one task.
    """
    base = visits.filter(
        F.col("hospitalid").isNotNull() & F.col("flag").isNotNull() & F.col("allcost").isNotNull()
    )
    stats = base.groupBy("hospitalid", "flag").agg(
        F.avg(F.col("allcost").cast("double")).alias("group_mean"),
        F.stddev_pop(F.col("allcost").cast("double")).alias("group_std"),
    )
    cost = F.col("allcost").cast("double")
    return (
        spread_join(base, stats, ["hospitalid", "flag"], probe="hospitalid")
        .filter((F.col("group_std") > 0) & (cost > F.col("group_mean") + threshold * F.col("group_std")))
        .select(
            "recordid",
            "hospitalid",
            "flag",
            "allcost",
            "group_mean",
            "group_std",
            ((cost - F.col("group_mean")) / F.col("group_std")).alias("z"),
        )
    )


def approx_distinct_doctors(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct doctors per hospital from an HLL sketch (exact for small counts).

    Ids are prefixed because the sketch leaves out empty strings.
    """
    return visits.groupBy("hospitalid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "doctorid"), lg_k)).cast("bigint").alias("doctors")
    )


def approx_cost_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per hospital and visit type."""
    q = F.percentile_approx("allcost", [0.5, 0.9, 0.99], accuracy)
    return (
        visits.filter(F.col("allcost").isNotNull())
        .groupBy("hospitalid", "flag")
        .agg(q.alias("_q"))
        .select(
            "hospitalid",
            "flag",
            *[F.col("_q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        )
    )


def approx_top_diseases(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent diseases.

    Counting per disease combines rows before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = visits.filter(F.col("diseaseid").isNotNull()).groupBy("diseaseid").agg(F.count(F.lit(1)).alias("visits"))
    return counts.orderBy(F.desc("visits"), "diseaseid").limit(k)


def sample_by_visit(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows whose visit id hashes into the sample; a visit's rows are kept or dropped together."""
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("recordid"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return df.filter(F.col("recordid").isNotNull() & keep)


def sampled_hospital_indicators(
    visits: DataFrame, payments: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Hospital indicators estimated from a hashed sample of visit ids.

    Sampling on the visit id keeps every payment with its visit, so both
    sides of the join shrink before the shuffle.  Ratios are estimated
    directly; visit counts are scaled up by ``1 / fraction``.
    """
    totals = single_pass_totals(
        paid_visits(sample_by_visit(visits, fraction, seed), sample_by_visit(payments, fraction, seed))
    )
    est = indicators(totals)
    return est.withColumn("hcount", F.round(F.col("hcount") / fraction).cast("bigint")).withColumn(
        "ocount", F.round(F.col("ocount") / fraction).cast("bigint")
    ).withColumn("sample_fraction", F.lit(float(fraction)))
