"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.schemas import MONEY, MONEY_TOTAL

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SUB_CENT_TEXT = r"[.][0-9]{3,}"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_days(start: str | Column = "starttime", end: str | Column = "endtime") -> Column:
    """Length of stay counting both the first and the last day; NULL if a date is NULL."""
    return (F.datediff(col(end), col(start)) + F.lit(1)).cast(T.IntegerType())


def ratio(numerator: str | Column, divisor: str | Column) -> Column:
    """True division as a double; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(col(numerator).cast(T.DoubleType()), col(divisor).cast(T.DoubleType()))


def money_total(c: str | Column) -> Column:
    return col(c).cast(MONEY_TOTAL)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def strict_date(text: str | Column) -> Column:
    """A date only if the text reads yyyy-MM-dd and names a real calendar day, else NULL."""
    t = col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def is_integer_text(text: str | Column) -> Column:
    t = col(text)
    return t.rlike(INTEGER_TEXT) & t.try_cast(T.IntegerType()).isNotNull()


def is_decimal_text(text: str | Column) -> Column:
    t = col(text)
    return t.rlike(DECIMAL_TEXT) & t.try_cast(T.DecimalType(38, 10)).isNotNull()


def money_from_text(text: str | Column) -> Column:
    """Decimal text rounded half up to cents, once: the cast itself rounds to the scale of money."""
    return col(text).try_cast(MONEY)


def tsv_field(c: str | Column, dtype: T.DataType, null: str = "") -> Column:
    """One value as plain text for a tab-separated line; NULL becomes ``null``, by default the empty field.

    A ``null`` that begins with a backslash is kept apart from text: such text gets another backslash in front.
    """
    c = col(c)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.DecimalType):
        text = c.cast(T.DecimalType(38, dtype.scale)).cast(T.StringType())
    else:
        text = c.cast(T.StringType())
    if null.startswith("\\"):
        text = F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)
    return F.coalesce(text, F.lit(null))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
