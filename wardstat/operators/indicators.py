"""Hospital indicators: ratios of totals, recomputed from the stored sums.

Each ratio divides two totals (never an average of per-visit ratios) and is a
double; it is NULL when the divisor is 0 or either side is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import month_start, ratio
from wardstat.functions.ordering import row_numbers
from wardstat.operators.totals import paid_visits, single_pass_columns, single_pass_measures, single_pass_totals
from wardstat.schemas import INPATIENT, OUTPATIENT, RATIOS


def indicators(totals: DataFrame, keys: Sequence[str] = ("hospitalid",)) -> DataFrame:
    """Visit counts and the nine ratios per group of a totals table."""
    cols = [F.col(k) for k in keys]
    cols.append(F.col("hcount"))
    for name, (num, den) in RATIOS.items():
        if name == "oavgcost":
            cols.append(F.col("ocount"))
        cols.append(ratio(num, den).alias(name))
    return totals.select(*cols)


def indicator_changes(current: DataFrame, previous: DataFrame, key: str = "hospitalid") -> DataFrame:
    """How each indicator differs between two states, for every row of ``current``.

    A change is NULL where either value is, or where ``previous`` lacks the row.
    """
    now, before = indicators(current, (key,)), indicators(previous, (key,))
    values = [c for c in now.columns if c != key]
    joined = now.join(before.select(key, *[F.col(c).alias("before_" + c) for c in values]), key, "left")
    return joined.select(key, *[(F.col(c) - F.col("before_" + c)).alias(c) for c in values])


def indicators_by(visits: DataFrame, payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Indicators per group over all paid visit rows (payments of any extract)."""
    totals = single_pass_totals(paid_visits(visits, payments), keys)
    return indicators(totals, keys)


DIMENSIONS = {
    "hospital": "hospitalid",
    "department": "departmentid",
    "doctor": "doctorid",
    "disease": "diseaseid",
}


def indicators_by_dimensions(
    visits: DataFrame, payments: DataFrame, dimensions: dict[str, str] = DIMENSIONS
) -> DataFrame:
    """Indicators per hospital, department, doctor and disease from one pass over the paid visits.

    The paid-visit join runs once and one aggregate with grouping sets
    produces every dimension (one shuffle instead of one join and aggregate
    per dimension).  ``dimension`` names the grouping and ``id`` holds its key;
    a NULL key is its own group, told apart from the grouped-out columns by
    the grouping id.
    """
    cols = list(dimensions.values())
    paid = paid_visits(visits, payments)
    totals = paid.groupingSets([[c] for c in cols], *cols).agg(
        *single_pass_measures(), F.grouping_id().alias("_gid")
    )
    full = (1 << len(cols)) - 1
    dimension = key = None
    for i, (name, c) in enumerate(dimensions.items()):
        kept = F.col("_gid") == F.lit(full - (1 << (len(cols) - 1 - i)))
        dimension = F.when(kept, F.lit(name)) if dimension is None else dimension.when(kept, F.lit(name))
        key = F.when(kept, F.col(c)) if key is None else key.when(kept, F.col(c))
    labelled = totals.select(dimension.alias("dimension"), key.alias("id"), *single_pass_columns())
    return indicators(labelled, ("dimension", "id"))


def monthly_indicators(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Hospital indicators per calendar month of visit start."""
    paid = paid_visits(visits, payments).withColumn("month", month_start("starttime"))
    return indicators(single_pass_totals(paid, ("month", "hospitalid")), ("month", "hospitalid"))


def guidance_ranking(totals: DataFrame) -> DataFrame:
    """Rank hospitals by recovery rate, separately for inpatient and outpatient care.

    Ties break on lower mean cost, then on the id, so ranks are 1..n without
    gaps.  Each rank is a distributed global numbering (no one-partition
    window); the two numberings are joined back on the hospital id.
    """
    ind = indicators(totals).select(
        "hospitalid", "havgfinproportion", "havgcost", "oavgfinproportion", "oavgcost"
    )

    def rank(rate: str, cost: str, name: str) -> DataFrame:
        order = [F.col(rate).desc_nulls_last(), F.col(cost).asc_nulls_last(), F.col("hospitalid").asc()]
        return row_numbers(ind.select("hospitalid", rate, cost), order, name).select(
            "hospitalid", F.col(name).cast("int").alias(name), rate
        )

    return rank("havgfinproportion", "havgcost", "hrank").join(
        rank("oavgfinproportion", "oavgcost", "orank"), "hospitalid"
    ).select("hospitalid", "hrank", "orank", "havgfinproportion", "oavgfinproportion")


def disease_hospital_ranking(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """For each disease, the hospitals that treated it, ranked by recovery rate, then by mean cost.

    Inpatient and outpatient care have ranks of their own; a hospital without visits of a type has no rank in
    it.  Only paid visits count.  Windows run over one row per disease and hospital.
    """
    treated = visits.filter(F.col("flag").isin(INPATIENT, OUTPATIENT) & F.col("diseaseid").isNotNull() & F.col("hospitalid").isNotNull())
    totals = single_pass_totals(paid_visits(treated, payments), ("diseaseid", "hospitalid")).fillna(0)
    columns = [F.col("diseaseid"), F.col("hospitalid")]
    for side in ("h", "o"):
        count, recovered, cost = f"{side}count", ratio(f"{side}recovery", f"{side}count"), ratio(f"{side}cost", f"{side}count")
        # Hospitals without such visits sort behind all others, so they take no rank from them.
        order = Window.partitionBy("diseaseid").orderBy((F.col(count) == 0), recovered.desc(), cost, "hospitalid")
        columns += [
            F.when(F.col(count) > 0, F.row_number().over(order)).alias(f"{side}rank"),
            F.col(count),
            recovered.alias(f"{side}avgfinproportion"),
            cost.alias(f"{side}avgcost"),
        ]
    return totals.select(*columns)
