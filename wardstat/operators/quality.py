"""Data-quality checks over the extract logs, the staged batch and the stored state.

Every check is an aggregate or a key join.  Rows with a NULL join key are
split off before a join rather than sent through it, so that a mass of NULL
ids cannot pile up in one join task; ids repeated on a large share of rows
are joined by broadcast (:mod:`wardstat.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardstat.functions.columns import money_total, zero_money
from wardstat.operators.skew import hot_keys, spread_join
from wardstat.operators.totals import visit_reimbursed_totals
from wardstat.schemas import MEASURES

ID_COLUMNS = {
    "hospital": "hospitalid",
    "disease": "diseaseid",
    "department": "departmentid",
    "doctor": "doctorid",
}


def _count_where(cond: Column, weight: str = "_n") -> Column:
    return F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0))).cast("bigint")


def visit_quality_counts(visits: DataFrame) -> DataFrame:
    """Per extract: rows, repeated rows and counts of each kind of bad value.

    Identical rows are collapsed first (with a count), which also makes the
    check cheap when one row is repeated very many times.
    """
    distinct = visits.groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("_n"))
    flag_ok = F.col("flag").isin(1, 2)
    recovery_ok = F.col("isrecovery").isin(0, 1)
    return distinct.groupBy("batch_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _count_where(F.col("hospitalid").isNull()).alias("null_hospital"),
        _count_where(F.coalesce(~flag_ok, F.lit(True))).alias("unknown_flag"),
        _count_where(F.col("endtime").isNull()).alias("missing_end"),
        _count_where(F.coalesce(F.col("endtime") < F.col("starttime"), F.lit(False))).alias("reversed_stay"),
        _count_where(F.coalesce(F.col("allcost") <= 0, F.lit(True))).alias("nonpositive_cost"),
        _count_where(F.coalesce(~recovery_ok, F.lit(True))).alias("bad_recovery"),
    )


def unknown_reference_ids(visits: DataFrame, id_lists: dict[str, DataFrame]) -> DataFrame:
    """Visit ids (per kind) that equal no entry of their id list, with their row counts.

    One scan of the visits turns the four id columns into (kind, id) rows,
    one aggregate counts them, and one anti join against all lists at once
    keeps the unknown ones.
    """
    pairs = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in ID_COLUMNS.items()]
    )
    counts = (
        visits.select(F.inline(pairs))
        .filter(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = None
    for kind, entries in id_lists.items():
        part = entries.select(F.lit(kind).alias("kind"), F.col("id"))
        known = part if known is None else known.unionByName(part)
    return counts.join(known.distinct(), ["kind", "id"], "left_anti")


def stay_anomalies(visits: DataFrame) -> DataFrame:
    """Visit rows whose stay dates are missing or reversed, with the issue."""
    issue = (
        F.when(F.col("starttime").isNull(), F.lit("missing_start"))
        .when(F.col("endtime").isNull(), F.lit("missing_end"))
        .when(F.col("endtime") < F.col("starttime"), F.lit("reversed"))
    )
    return visits.select(
        "recordid", "hospitalid", "flag", "starttime", "endtime", "batch_date", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def _norm(c: Column) -> Column:
    """Lower case without white space at the ends, Unicode's kinds of it included."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))


def near_match_hospital_ids(visits: DataFrame, hospital_list: DataFrame) -> DataFrame:
    """Unknown visit hospital ids that equal a list entry up to case and surrounding spaces."""
    counts = (
        visits.filter(F.col("hospitalid").isNotNull())
        .groupBy("hospitalid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = hospital_list.select(F.col("id").alias("hospitalid")).distinct()
    unknown = counts.join(listed, "hospitalid", "left_anti").withColumn("_norm", _norm(F.col("hospitalid")))
    entries = (
        hospital_list.filter(F.col("id") != "")
        .select(F.col("id").alias("list_id"), _norm(F.col("id")).alias("_norm"))
        .distinct()
    )
    return unknown.join(entries, "_norm", "inner").select("hospitalid", "list_id", "rows")


def duplicate_payment_rows(payments: DataFrame) -> DataFrame:
    """Payment rows delivered more than once, identical in every column (NULLs equal)."""
    return (
        payments.groupBy("recordid", "reimbursetime", "recost", "batch_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def orphan_payments(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Per extract: payments whose id matches no visit of any extract, and payments without id."""
    known = visits.select("recordid").distinct()
    orphans = (
        spread_join(payments.filter(F.col("recordid").isNotNull()), known, ["recordid"], "left_anti")
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("orphan_rows"),
            money_total(F.sum("recost")).alias("orphan_amount"),
        )
    )
    per_batch = payments.groupBy("batch_date").agg(
        F.count_if(F.col("recordid").isNull()).alias("null_id_rows")
    )
    return per_batch.join(orphans, "batch_date", "left").select(
        "batch_date",
        F.coalesce("orphan_rows", F.lit(0).cast("bigint")).alias("orphan_rows"),
        money_total(F.coalesce("orphan_amount", zero_money())).alias("orphan_amount"),
        "null_id_rows",
    )


def unpaid_visits(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Per hospital and visit type: visits unpaid within their extract, and never paid."""
    ided = payments.filter(F.col("recordid").isNotNull())
    in_batch = ided.select("recordid", "batch_date").distinct().withColumn("_in_batch", F.lit(True))
    any_batch = ided.select("recordid").distinct().withColumn("_any", F.lit(True))
    marked = spread_join(
        spread_join(visits, in_batch, ["recordid", "batch_date"], "left"),
        any_batch,
        ["recordid"],
        "left",
        probe_from=visits,
    )
    unpaid = F.col("_in_batch").isNull()
    return (
        marked.groupBy("hospitalid", "flag")
        .agg(
            F.count_if(unpaid).alias("unpaid_in_batch"),
            F.count_if(F.col("_any").isNull()).alias("never_paid"),
            money_total(F.coalesce(F.sum(F.when(unpaid, F.col("allcost"))), zero_money())).alias("unpaid_cost"),
        )
        .filter(F.col("unpaid_in_batch") > 0)
    )


def over_reimbursed_visits(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct visit rows whose payments (all extracts) add up to more than their cost."""
    paid = visit_reimbursed_totals(payments.filter(F.col("recordid").isNotNull()))
    return (
        spread_join(visits.distinct(), paid, ["recordid"], probe_from=visits)
        .filter(F.col("allrecost") > F.col("allcost"))
        .select("recordid", "hospitalid", "batch_date", "allcost", "allrecost")
    )


def late_payments(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments delivered in a later extract than the first delivery of their visit."""
    first = visits.groupBy("recordid").agg(F.min("batch_date").alias("visit_batch"))
    return (
        spread_join(payments.filter(F.col("recordid").isNotNull()), first, ["recordid"])
        .filter(F.col("batch_date") > F.col("visit_batch"))
        .select(
            "recordid",
            "recost",
            "batch_date",
            "visit_batch",
            F.datediff("batch_date", "visit_batch").cast("int").alias("days_late"),
        )
    )


def late_staged_payments(
    staged_visits: DataFrame, staged_payments: DataFrame, visits: DataFrame
) -> DataFrame:
    """Staged payments for visits of earlier extracts, per hospital of the visit."""
    staged_ids = staged_visits.select("recordid").distinct()
    late = spread_join(staged_payments, staged_ids, ["recordid"], "left_anti")
    hospitals = visits.filter(F.col("hospitalid").isNotNull()).select("recordid", "hospitalid").distinct()
    return (
        spread_join(late, hospitals, ["recordid"], probe_from=staged_payments)
        .groupBy("hospitalid")
        .agg(F.count(F.lit(1)).alias("payments"), money_total(F.sum("recost")).alias("amount"))
    )


def validate_state(state: DataFrame, hospital_list: DataFrame) -> DataFrame:
    """Every rule each stored hospital row breaks, one row per (hospitalid, rule).

    Besides value rules, a key stored twice is reported as ``duplicate_key``,
    since the merge requires unique keys.
    """
    listed = hospital_list.select(F.col("id").alias("hospitalid")).distinct().withColumn("_listed", F.lit(True))
    counted = state.groupBy("hospitalid").agg(F.count(F.lit(1)).alias("_copies"))
    s = state.join(listed, "hospitalid", "left").join(counted, "hospitalid", "left")
    c = F.col
    rules = [
        ("null_measure", F.exists(F.array(*[c(m).isNull() for m in MEASURES]), lambda x: x)),
        ("negative", F.exists(F.array(*[F.coalesce(c(m) < 0, F.lit(False)) for m in MEASURES]), lambda x: x)),
        (
            "recovery_exceeds_count",
            F.coalesce(c("hrecovery") > c("hcount"), F.lit(False))
            | F.coalesce(c("orecovery") > c("ocount"), F.lit(False)),
        ),
        ("oday_mismatch", F.coalesce(c("oday") != c("ocount"), F.lit(False))),
        (
            "cost_without_visits",
            F.coalesce((c("hcount") == 0) & (c("hcost") != 0), F.lit(False))
            | F.coalesce((c("ocount") == 0) & (c("ocost") != 0), F.lit(False)),
        ),
        ("unknown_hospital", c("hospitalid").isNotNull() & c("_listed").isNull()),
        ("duplicate_key", F.coalesce(c("_copies") > 1, F.lit(False))),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return s.select("hospitalid", F.explode(codes).alias("rule")).distinct()


def visit_corrections(visits: DataFrame) -> DataFrame:
    """Visits delivered in two or more distinct versions, and whether the cost changed.

    The rows of a visit id are compared where they meet, so they are dealt by the id once.  An id on a large
    share of the rows would fill one task that way.  Its rows are collapsed to distinct ones first, by many tasks.
    """
    hot = hot_keys(visits, "recordid")
    if not hot:
        return _corrections_in_order(visits)
    frequent = F.coalesce(F.col("recordid").isin(hot), F.lit(False))
    versions = visits.filter(frequent).distinct().groupBy("recordid")
    corrected = versions.agg(F.count(F.lit(1)).alias("versions"), *_changes()).filter(F.col("versions") >= 2)
    return _corrections_in_order(visits.filter(~frequent)).unionByName(corrected)


def _corrections_in_order(visits: DataFrame) -> DataFrame:
    """Corrections from the sorted rows of each id: equal rows share a rank, and the last rank counts the versions.

    Ids with one row are dropped before the rest is worked out; every window uses the same sort.
    """
    in_order = Window.partitionBy("recordid").orderBy(*[c for c in visits.columns if c != "recordid"])
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = F.dense_rank().over(in_order).cast("bigint").alias("versions")
    is_last = F.lead(F.lit(True)).over(in_order).isNull().alias("_last")
    repeated = visits.withColumn("_rows", F.count(F.lit(1)).over(whole)).filter(F.col("_rows") > 1)
    return repeated.select("recordid", versions, *_changes(whole), is_last).filter(F.col("_last") & (F.col("versions") >= 2)).drop("_last")


def _changes(window: WindowSpec | None = None) -> list[Column]:
    """First and last extract, and whether the cost differs, of a group or a window; repeated rows do not matter.

    More than one distinct cost (NULL counting as a value) means two different non-NULL costs (min below max),
    or a NULL next to a non-NULL cost.
    """

    def of(c: Column) -> Column:
        return c.over(window) if window else c

    cost = F.col("allcost")
    differs = F.coalesce(of(F.min(cost)) < of(F.max(cost)), F.lit(False))
    partly_null = (of(F.count(cost)) > 0) & (of(F.count(F.lit(1))) > of(F.count(cost)))
    return [
        of(F.min("batch_date")).alias("first_batch"),
        of(F.max("batch_date")).alias("last_batch"),
        (differs | partly_null).alias("cost_changed"),
    ]
