"""Generated tables: exact counts, ranges, payment rules and partition independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstat.sources import generate


@pytest.fixture(scope="module")
def lists(spark):
    def ids(prefix, n, extra=()):
        return spark.createDataFrame([(f"{prefix}{i}",) for i in range(n)] + [(x,) for x in extra], "id string")

    return {
        "hospital": ids("H", 39, ["", "H1 "]),
        "disease": ids("D", 300),
        "department": ids("P", 17, ["P1"]),
        "doctor": ids("C", 100),
    }


def test_visit_invariants(spark, lists):
    v = generate.generate_visits(spark, lists, n=2001, seed=7, run_date="2027-01-03").cache()
    assert v.count() == 2001
    assert v.select(F.count_distinct("recordid")).first()[0] == 2001
    flags = {r["flag"]: r["count"] for r in v.groupBy("flag").count().collect()}
    assert flags == {1: 501, 2: 1500}
    bad = v.filter(
        (F.col("starttime") < F.lit(dt.date(2004, 1, 1)))
        | (F.col("starttime") >= F.lit(dt.date(2027, 1, 3)))
        | ((F.col("flag") == 2) & (F.col("endtime") != F.col("starttime")))
        | ((F.col("flag") == 1) & ~F.datediff("endtime", "starttime").between(8, 44))
        | (F.col("allcost") < 10)
        | ((F.col("flag") == 1) & (F.col("allcost") >= 100000))
        | ((F.col("flag") == 2) & (F.col("allcost") >= 1000))
        | ~F.col("isrecovery").isin(0, 1)
    )
    assert bad.count() == 0
    hospitals = {r["hospitalid"] for r in v.select("hospitalid").distinct().collect()}
    assert hospitals <= {f"H{i}" for i in range(39)} | {"", "H1 "}


def test_same_rows_under_any_partitioning(spark, lists):
    a = generate.generate_visits(spark, lists, n=500, seed=3)
    shuffled = {k: df.repartition(5) for k, df in lists.items()}
    b = generate.generate_visits(spark, shuffled, n=500, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate.generate_visits(spark, lists, n=500, seed=4)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_payment_invariants(spark, lists):
    v = generate.generate_visits(spark, lists, n=3000, seed=11).cache()
    p = generate.generate_payments(v, seed=11)
    per_visit = p.groupBy("recordid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("recost").alias("paid"), F.min("recost").alias("smallest"),
        F.count_distinct("reimbursetime").alias("dates"), F.first("reimbursetime").alias("paid_on"),
    )
    joined = v.join(per_visit, "recordid", "full_outer")
    assert joined.filter(F.col("n").isNull() | F.col("allcost").isNull()).count() == 0
    bad = joined.filter(
        ~F.col("n").between(1, 10)
        | (F.col("smallest") < 1)
        | (F.col("paid") > F.col("allcost") * 0.8)
        | (F.col("dates") != 1)
        | (F.col("paid_on") != F.col("endtime"))
    )
    assert bad.count() == 0
    again = generate.generate_payments(v.repartition(7), seed=11)
    assert sorted(map(tuple, p.collect())) == sorted(map(tuple, again.collect()))
