"""Parsing staged lines: tolerated irregularities, fatal lines and issue codes.

Every line here is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import rows
from wardstat.sources import staged

GOOD = "v1\tH1\tD1\tP1\tC1\t1\t2018-01-01\t2018-01-03\t10.00\t1"


def _parse_visits(spark, lines):
    return staged.parse_visit_lines(rows.lines_df(spark, [(x,) for x in lines]))


def _parse_payments(spark, lines):
    return staged.parse_payment_lines(rows.lines_df(spark, [(x,) for x in lines]))


def test_payment_line_irregularities(spark):
    got = _parse_payments(
        spark,
        [
            "r1\t2018-01-01\t5.00\tx",
            "\t2018-01-01\t5.00",
            "r1\tnotadate\t5.00",
            "r1\t2018-01-01\t1.005",
            "r1\t2026-02-30\t-2.5",
            "r1\t20180101\t7",
        ],
    ).collect()
    assert [tuple(r) for r in got] == [
        ("r1", dt.date(2018, 1, 1), Decimal("5.00")),
        ("", dt.date(2018, 1, 1), Decimal("5.00")),
        ("r1", None, Decimal("5.00")),
        ("r1", dt.date(2018, 1, 1), Decimal("1.01")),
        ("r1", None, Decimal("-2.50")),
        ("r1", None, Decimal("7.00")),
    ]


def test_visit_line_keeps_ids_as_written_and_ignores_extra_fields(spark):
    line = " h x\tHSP1 \tD1\t\tC1\t3\t2024-02-29\t2024-03-01\t12.345\t2\textra\tmore"
    (r,) = _parse_visits(spark, [line, GOOD]).filter(F.col("flag") == 3).collect()
    assert r["recordid"] == " h x" and r["hospitalid"] == "HSP1 " and r["departmentid"] == ""
    assert r["starttime"] == dt.date(2024, 2, 29) and r["allcost"] == Decimal("12.35")
    assert r["isrecovery"] == 2


@pytest.mark.parametrize(
    "bad",
    [
        "",
        "v1\tH1\tD1",
        "v1\tH1\tD1\tP1\tC1\tx\t2018-01-01\t2018-01-03\t10.00\t1",
        "v1\tH1\tD1\tP1\tC1\t1\t2018-01-01\t2018-01-03\tabc\t1",
        "v1\tH1\tD1\tP1\tC1\t1\t2018-01-01\t2018-01-03\t5.00\r\t1",
        "v1\tH1\tD1\tP1\tC1\t1\t2018-01-01\t2018-01-03\t10.00\t",
    ],
)
def test_fatal_visit_line_fails_every_use(spark, bad):
    df = _parse_visits(spark, [GOOD, bad])
    with pytest.raises(PySparkException):
        df.count()
    with pytest.raises(PySparkException):
        df.filter(F.col("flag") == 1).select("hospitalid").collect()
    with pytest.raises(PySparkException):
        df.groupBy("hospitalid").count().collect()


def test_fatal_payment_line_fails_the_job(spark):
    with pytest.raises(PySparkException):
        _parse_payments(spark, ["r1\t2018-01-01\t5.00", "r1\t2018-01-01"]).collect()
    with pytest.raises(PySparkException):
        _parse_payments(spark, ["r1\t2018-01-01\tabc"]).select("recordid").collect()


def test_first_fatal_line_reports_one(spark):
    v = rows.lines_df(spark, [(GOOD,)])
    p = rows.lines_df(spark, [("r1\t2018-01-01\t5.00",), ("r2\tbad",)])
    assert staged.first_fatal_line(v, v.limit(0).union(rows.lines_df(spark, [("r1\t2018-01-01\t1",)]))) is None
    assert "r2" in staged.first_fatal_line(v, p)


def test_issue_codes_in_fixed_order(spark):
    visit_lines = rows.lines_df(
        spark,
        [
            (GOOD,),
            ("v2\t\tD1\tP1\tC1\t9\t2026-02-30\t\t1.234\t1\textra",),
            ("v3\tH1",),
            ("v4\tH 1\tD1\tP1\tC1\t2\t2018-01-01\t2018-01-01\t1.50\t0",),
        ],
    )
    payment_lines = rows.lines_df(spark, [("r1\t2018-01-01\t5.00",), ("\t\t5.005",), ("r2\t2018/01/01\tx",)])
    got = {(r["kind"], r["line"]): r["issues"] for r in staged.staged_line_issues(visit_lines, payment_lines).collect()}
    assert got == {
        ("record", "v2\t\tD1\tP1\tC1\t9\t2026-02-30\t\t1.234\t1\textra"): [
            "extra_fields",
            "empty_id",
            "bad_date",
            "missing_date",
            "unknown_flag",
            "sub_cent",
        ],
        ("record", "v3\tH1"): ["fatal"],
        ("reimburse", "\t\t5.005"): ["empty_id", "missing_date", "sub_cent"],
        ("reimburse", "r2\t2018/01/01\tx"): ["fatal", "bad_date"],
    }


def test_money_is_rounded_once(spark):
    lines = [f"r{i}\t2018-01-01\t{x}" for i, x in enumerate(("1.00499999999999", "1.005", "-1.005"))]
    got = [str(r["recost"]) for r in _parse_payments(spark, lines).orderBy("recordid").collect()]
    assert got == ["1.00", "1.01", "-1.01"]
