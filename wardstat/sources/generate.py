"""Synthetic visit and payment tables at any scale.

Every random draw is a hash of the row number, the seed and a tag
(``xxhash64``), never ``rand()``: the same seed gives the same rows whatever
the partitioning.  Keys come from the four id lists, every line of a list
equally likely; each list is given a contiguous index by a distributed
sort-and-offset (:func:`wardstat.functions.ordering.row_numbers`), and
generated rows join it on a hashed index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.ordering import row_numbers
from wardstat.schemas import MONEY

FIRST_START = "2004-01-01"
UNIT = 2**52
# Stay of an inpatient visit: starttime plus 8 to 44 days.
MIN_EXTRA_DAYS = 8
EXTRA_DAY_CHOICES = 37
# Cost caps in whole currency units: inpatient, outpatient; floor of 10.00.
INPATIENT_CAP = 100000
OUTPATIENT_CAP = 1000
MIN_COST_CENTS = 1000
# Payments: 1 to 10 per visit, together at most 80% of the cost, each at least 1.00.
MAX_PAYMENTS = 10
PAID_SHARE_PERCENT = 80
MIN_PAYMENT_CENTS = 100


def _draw(seed: int, tag: str, *keys: Column) -> Column:
    return F.xxhash64(*keys, F.lit(seed), F.lit(tag))


def _unit(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform double in [0, 1) from a hash."""
    return F.pmod(_draw(seed, tag, *keys), F.lit(UNIT)).cast("double") / F.lit(float(UNIT))


def indexed_list(ids: DataFrame) -> DataFrame:
    """Each line of an id list with a contiguous index 0..n-1 (``_idx``), ordered by id."""
    numbered = row_numbers(ids.select("id"), [F.col("id")], "_pos")
    return numbered.select((F.col("_pos") - 1).alias("_idx"), "id")


def _pick(rows: DataFrame, entries: DataFrame, size: int, seed: int, tag: str, name: str) -> DataFrame:
    pick = F.pmod(_draw(seed, tag, F.col("row")), F.lit(size)).alias(f"_{name}_idx")
    keyed = rows.select("*", pick)
    return keyed.join(
        entries.select(F.col("_idx").alias(f"_{name}_idx"), F.col("id").alias(name)), f"_{name}_idx"
    ).drop(f"_{name}_idx")


def _uuid_text(seed: int, row: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string")))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def generate_visits(
    spark: SparkSession,
    id_lists: dict[str, DataFrame],
    n: int = 100000,
    seed: int = 42,
    run_date: str | dt.date = "2027-01-03",
) -> DataFrame:
    """``n`` visits: row i is inpatient when i mod 4 = 0, else outpatient.

    ``id_lists`` maps hospital, disease, department and doctor to their id
    lists (column ``id``).  Start dates are uniform from 2004-01-01 to the day
    before ``run_date``.
    """
    run = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
    start_days = (run - dt.date.fromisoformat(FIRST_START)).days
    rows = spark.range(n).withColumnRenamed("id", "row")
    for kind in ("hospital", "disease", "department", "doctor"):
        entries = indexed_list(id_lists[kind])
        size = entries.count()
        if size == 0:
            raise ValueError(f"the {kind} id list is empty")
        rows = _pick(rows, entries, size, seed, kind, f"{kind}id")
    row = F.col("row")
    inpatient = F.pmod(row, F.lit(4)) == 0
    flag = F.when(inpatient, F.lit(1)).otherwise(F.lit(2))
    start = F.date_add(F.lit(FIRST_START).cast("date"), F.pmod(_draw(seed, "start", row), F.lit(start_days)).cast("int"))
    extra = F.lit(MIN_EXTRA_DAYS) + F.pmod(_draw(seed, "stay", row), F.lit(EXTRA_DAY_CHOICES)).cast("int")
    cap = F.when(inpatient, F.lit(INPATIENT_CAP)).otherwise(F.lit(OUTPATIENT_CAP))
    cents = F.greatest(F.floor(_unit(seed, "cost", row) * cap * 100), F.lit(MIN_COST_CENTS))
    return rows.select(
        _uuid_text(seed, row).alias("recordid"),
        "hospitalid",
        "diseaseid",
        "departmentid",
        "doctorid",
        flag.cast("int").alias("flag"),
        start.alias("starttime"),
        F.when(inpatient, F.date_add(start, extra)).otherwise(start).alias("endtime"),
        (cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("allcost"),
        F.pmod(_draw(seed, "recovery", row), F.lit(2)).cast("int").alias("isrecovery"),
    )


def generate_payments(visits: DataFrame, seed: int = 42) -> DataFrame:
    """One to ten payments per visit, dated at discharge, together at most 80% of its cost.

    Working in whole cents, each payment takes a random part (at least 1.00)
    of what is left of the paid share; the run stops early when less than
    1.00 is left.  The fold runs inside one expression per visit.
    """
    rid = F.col("recordid")
    count = F.lit(1) + F.pmod(_draw(seed, "payments", rid), F.lit(MAX_PAYMENTS)).cast("int")
    budget = F.floor(F.col("allcost") * PAID_SHARE_PERCENT).cast("bigint")
    start = F.struct(budget.alias("left"), F.array().cast("array<bigint>").alias("paid"))

    def step(acc: Column, j: Column) -> Column:
        share = F.floor(_unit(seed, "payment", rid, j) * acc["left"]).cast("bigint")
        amount = F.greatest(share, F.lit(MIN_PAYMENT_CENTS).cast("bigint"))
        return F.when(acc["left"] < MIN_PAYMENT_CENTS, acc).otherwise(
            F.struct((acc["left"] - amount).alias("left"), F.array_append(acc["paid"], amount).alias("paid"))
        )

    folded = F.aggregate(F.sequence(F.lit(1), count), start, step)
    return visits.select(rid, F.col("endtime").alias("reimbursetime"), F.explode(folded["paid"]).alias("_cents")).select(
        "recordid", "reimbursetime", (F.col("_cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("recost")
    )
