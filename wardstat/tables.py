"""Named source tables, read from a folder of Parquet files with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat import schemas

TABLE_SCHEMAS = {
    "visit_record": schemas.VISIT_EXTRACT,
    "reimbursement": schemas.PAYMENT_EXTRACT,
    "visit_lines": schemas.LINES,
    "payment_lines": schemas.LINES,
    "history_totals": schemas.TOTALS,
    "hospital_list": schemas.ID_LIST,
    "disease_list": schemas.ID_LIST,
    "department_list": schemas.ID_LIST,
    "doctor_list": schemas.ID_LIST,
}

ID_LISTS = {
    "hospital": "hospital_list",
    "disease": "disease_list",
    "department": "department_list",
    "doctor": "doctor_list",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Expose the tables of ``folder`` to SQL under their names (session temporary views)."""
    names = names or list(TABLE_SCHEMAS)
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return names


def preview(df: DataFrame, n: int = 20, by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a stage, in key order when ``by`` is given (a distributed top-n)."""
    return (df.orderBy(*by) if by else df).limit(n)
