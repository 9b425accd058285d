"""Small hand-built tables for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardstat import schemas

D = dt.date.fromisoformat


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# Edge fixture: visits A-E exercising paid/unpaid visits, one-sided hospitals,
# a zero divisor, a leap day and an unknown visit type.
VISITS = [
    ("r01", "A", "d1", "p1", "c1", 1, D("2018-01-01"), D("2018-01-10"), money(1000), 1),
    ("r02", "A", "d2", "p1", "c2", 1, D("2016-02-25"), D("2016-03-04"), money(3000), 0),
    ("r03", "A", "d1", "p2", "c1", 2, D("2018-01-05"), D("2018-01-05"), money(100), 1),
    ("r04", "A", "d3", "p2", "c3", 2, D("2018-01-06"), D("2018-01-08"), money(300), 0),
    ("r05", "A", "d1", "p1", "c1", 1, D("2018-02-01"), D("2018-02-10"), money(9999), 1),
    ("r06", "B", "d1", "p1", "c4", 1, D("2018-03-01"), D("2018-03-01"), money(500), 1),
    ("r07", "C", "d2", "p2", "c5", 2, D("2018-03-02"), D("2018-03-02"), money(80), 0),
    ("r08", "D", "d2", "p1", "c6", 1, D("2018-04-01"), D("2018-04-09"), money(0), 0),
    ("r09", "D", "d3", "p2", "c6", 2, D("2018-04-02"), D("2018-04-02"), money(20), 1),
    ("r10", "E", "d3", "p2", "c7", 3, D("2018-05-01"), D("2018-05-01"), money(70), 1),
]

PAYMENTS = [
    ("r01", D("2018-01-10"), money(300)),
    ("r01", D("2018-01-10"), money(300)),
    ("r02", D("2016-03-04"), money(1400)),
    ("r03", D("2018-01-05"), money(50)),
    ("r04", D("2018-01-08"), money(150)),
    ("r06", D("2018-03-01"), money(400)),
    ("r07", D("2018-03-02"), money(40)),
    ("r08", D("2018-04-09"), money(0)),
    ("r09", D("2018-04-02"), money(10)),
    ("r10", D("2018-05-01"), money(7)),
    ("r99", D("2018-06-01"), money(123)),
]

HISTORY = [
    ("A", 2, money(2000), money(1000), 2, 21, 3, money(600), money(300), 1, 3),
    ("B", 1, money(100), money(50), 0, 9, 1, money(10), money(5), 1, 1),
    ("Z", 1, money(800), money(400), 1, 10, 2, money(200), money(100), 1, 2),
]

SINGLE_PASS = {
    "A": (2, money(4000), money(2000), 1, 19, 2, money(400), money(200), 1, 2),
    "B": (1, money(500), money(400), 1, 1, 0, money(0), money(0), 0, 0),
    "C": (0, money(0), money(0), 0, 0, 1, money(80), money(40), 0, 1),
    "D": (1, money(0), money(0), 0, 9, 1, money(20), money(10), 1, 1),
    "E": (0, money(0), money(0), 0, 0, 0, money(0), money(0), 0, 0),
}

MERGED = {
    "A": (4, money(6000), money(3000), 3, 40, 5, money(1000), money(500), 2, 5),
    "D": (1, money(0), money(0), 0, 9, 1, money(20), money(10), 1, 1),
}

INDICATORS = {
    "A": (4, 1500.0, 750.0, 0.5, 10.0, 0.75, 5, 200.0, 100.0, 0.5, 0.4),
    "D": (1, 0.0, 0.0, None, 9.0, 0.0, 1, 20.0, 10.0, 0.5, 1.0),
}


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def visit_lines(rows=VISITS) -> list[tuple[str]]:
    return [("\t".join(_text(v) for v in r),) for r in rows]


def payment_lines(rows=PAYMENTS) -> list[tuple[str]]:
    return [("\t".join(_text(v) for v in r),) for r in rows]


def visits_df(spark, rows=VISITS):
    return spark.createDataFrame(rows, schemas.VISIT)


def payments_df(spark, rows=PAYMENTS):
    return spark.createDataFrame(rows, schemas.PAYMENT)


def history_df(spark, rows=HISTORY):
    return spark.createDataFrame(rows, schemas.TOTALS)


def lines_df(spark, lines):
    return spark.createDataFrame(lines, schemas.LINES)


def by_key(df, key="hospitalid"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}
