"""Staged tab-separated visit and payment lines: parsing and validation.

A staged batch arrives as headerless text files, one line per visit or payment.
Parsing uses a fixed positional schema and never infers types:

* fields are split on the tab character; fields past the schema are ignored;
* ids are kept exactly as written (an empty field is the empty string);
* a date is a date only if it reads ``yyyy-MM-dd`` and names a real day;
* money is rounded half up to cents;
* a blank line, a short line or a non-numeric number is *fatal*.

A fatal line fails the whole Spark job.  Every parsed column is guarded by the
same check, and a filter repeats it, so no later projection, pruning or filter
can let a fatal line slip through silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.columns import (
    SUB_CENT_TEXT,
    is_decimal_text,
    is_integer_text,
    money_from_text,
    strict_date,
)
from wardstat.schemas import PAYMENT_FIELDS, VISIT_FIELDS

VISIT_KIND = "record"
PAYMENT_KIND = "reimburse"

# Positions of the visit fields in a staged line.
_V = {name: i for i, name in enumerate(VISIT_FIELDS)}
_P = {name: i for i, name in enumerate(PAYMENT_FIELDS)}
VISIT_ID_FIELDS = ["recordid", "hospitalid", "diseaseid", "departmentid", "doctorid"]


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of staged text files as one ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _parts(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def staged_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The id field of each staged line (``recordid``), split without parsing the rest.

    A cheap way to look at the ids of a batch, for example to find ids
    repeated on many lines before the full parse runs.
    """
    return lines.select(_field(_parts(F.col(line_col)), 0).alias("recordid"))


def visit_line_is_fatal(line: str | Column = "line") -> Column:
    """True for a visit line the parser rejects: blank, short, or a bad number."""
    line = F.col(line) if isinstance(line, str) else line
    parts = _parts(line)
    fatal = (
        (line == "")
        | (F.size(parts) < len(VISIT_FIELDS))
        | ~is_integer_text(_field(parts, _V["flag"]))
        | ~is_integer_text(_field(parts, _V["isrecovery"]))
        | ~is_decimal_text(_field(parts, _V["allcost"]))
    )
    return F.coalesce(fatal, F.lit(True))


def payment_line_is_fatal(line: str | Column = "line") -> Column:
    """True for a payment line the parser rejects: blank, short, or a bad amount."""
    line = F.col(line) if isinstance(line, str) else line
    parts = _parts(line)
    fatal = (
        (line == "")
        | (F.size(parts) < len(PAYMENT_FIELDS))
        | ~is_decimal_text(_field(parts, _P["recost"]))
    )
    return F.coalesce(fatal, F.lit(True))


def _guard(line: Column, what: str) -> Column:
    message = F.concat(F.lit(f"fatal staged {what} line: "), F.substring(line, 1, 200))
    return F.raise_error(message)


def _guarded(fatal: Column, error: Column, value: Column) -> Column:
    return F.when(fatal, error).otherwise(value)


def _split_and_check(lines: DataFrame, line_col: str, is_fatal) -> DataFrame:
    """Lines with their fields and fatal flag, computed once per line."""
    line = F.col(line_col)
    return lines.select(
        line.alias("_line"), _parts(line).alias("_parts"), is_fatal(line).alias("_fatal")
    )


def _guarded_select(checked: DataFrame, values: dict[str, Column], order: list[str], what: str) -> DataFrame:
    fatal = F.col("_fatal")
    error = _guard(F.col("_line"), what)
    return checked.filter(_guarded(fatal, error, F.lit(True))).select(
        *[_guarded(fatal, error, values[name]).alias(name) for name in order]
    )


def parse_visit_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed visits from staged visit lines, one row per line occurrence."""
    checked = _split_and_check(lines, line_col, visit_line_is_fatal)
    parts = F.col("_parts")

    def text(name: str) -> Column:
        return _field(parts, _V[name])

    values = {name: text(name) for name in VISIT_ID_FIELDS}
    values["flag"] = text("flag").try_cast("int")
    values["starttime"] = strict_date(text("starttime"))
    values["endtime"] = strict_date(text("endtime"))
    values["allcost"] = money_from_text(text("allcost"))
    values["isrecovery"] = text("isrecovery").try_cast("int")
    return _guarded_select(checked, values, VISIT_FIELDS, "visit")


def parse_payment_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed payments from staged payment lines, one row per line occurrence."""
    checked = _split_and_check(lines, line_col, payment_line_is_fatal)
    parts = F.col("_parts")
    values = {
        "recordid": _field(parts, _P["recordid"]),
        "reimbursetime": strict_date(_field(parts, _P["reimbursetime"])),
        "recost": money_from_text(_field(parts, _P["recost"])),
    }
    return _guarded_select(checked, values, PAYMENT_FIELDS, "payment")


def first_fatal_line(visit_lines: DataFrame, payment_lines: DataFrame) -> str | None:
    """Return one fatal line of a staged batch, or None when every line parses.

    Used by jobs with several sinks, so that a bad batch stops them before any
    sink is written.  Only one row ever reaches the driver.
    """
    bad = (
        visit_lines.filter(visit_line_is_fatal("line")).select(F.lit(VISIT_KIND).alias("kind"), "line")
        .unionByName(
            payment_lines.filter(payment_line_is_fatal("line")).select(
                F.lit(PAYMENT_KIND).alias("kind"), "line"
            )
        )
        .limit(1)
        .collect()
    )
    if not bad:
        return None
    return f"{bad[0]['kind']}: {bad[0]['line'][:200]!r}"


def _date_issues(text: Column) -> tuple[Column, Column]:
    bad = (text != "") & strict_date(text).isNull()
    missing = text == ""
    return bad, missing


def _issue_array(codes: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]))


def visit_line_issues(lines: DataFrame) -> DataFrame:
    """Issue codes of each staged visit line that has any; the job never fails."""
    line = F.col("line")
    parts = _parts(line)
    n = F.size(parts)

    def text(name: str) -> Column:
        return _field(parts, _V[name])

    empty_id = F.exists(
        F.array(*[F.coalesce(text(c) == "", F.lit(False)) for c in VISIT_ID_FIELDS]), lambda x: x
    )
    bad_start, missing_start = _date_issues(text("starttime"))
    bad_end, missing_end = _date_issues(text("endtime"))
    flag = text("flag")
    codes = [
        ("fatal", visit_line_is_fatal(line)),
        ("extra_fields", n > len(VISIT_FIELDS)),
        ("empty_id", empty_id),
        ("bad_date", F.coalesce(bad_start, F.lit(False)) | F.coalesce(bad_end, F.lit(False))),
        ("missing_date", F.coalesce(missing_start, F.lit(False)) | F.coalesce(missing_end, F.lit(False))),
        (
            "unknown_flag",
            flag.isNotNull() & F.coalesce(~flag.try_cast("int").isin(1, 2), F.lit(True)),
        ),
        ("sub_cent", F.coalesce(text("allcost").rlike(SUB_CENT_TEXT), F.lit(False))),
    ]
    return _with_issues(lines, codes, VISIT_KIND)


def payment_line_issues(lines: DataFrame) -> DataFrame:
    """Issue codes of each staged payment line that has any; the job never fails."""
    line = F.col("line")
    parts = _parts(line)
    n = F.size(parts)
    bad, missing = _date_issues(_field(parts, _P["reimbursetime"]))
    codes = [
        ("fatal", payment_line_is_fatal(line)),
        ("extra_fields", n > len(PAYMENT_FIELDS)),
        ("empty_id", F.coalesce(_field(parts, _P["recordid"]) == "", F.lit(False))),
        ("bad_date", F.coalesce(bad, F.lit(False))),
        ("missing_date", F.coalesce(missing, F.lit(False))),
        ("sub_cent", F.coalesce(_field(parts, _P["recost"]).rlike(SUB_CENT_TEXT), F.lit(False))),
    ]
    return _with_issues(lines, codes, PAYMENT_KIND)


def _with_issues(lines: DataFrame, codes: list[tuple[str, Column]], kind: str) -> DataFrame:
    return (
        lines.select(F.lit(kind).alias("kind"), "line", _issue_array(codes).alias("issues"))
        .filter(F.size("issues") > 0)
    )


def staged_line_issues(visit_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Every staged line carrying an irregularity, with its issue codes in fixed order."""
    return visit_line_issues(visit_lines).unionByName(payment_line_issues(payment_lines))
