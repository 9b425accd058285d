"""Moving batches between the source tables, staging text and typed batch tables.

* :func:`extract_increment` writes one extract of the visit and payment
  source tables as headerless TSV into a fresh staging folder (the folder
  must not exist).  The source DataFrames may come from Parquet or from a
  partitioned JDBC read; either way the read is parallel.
* :func:`store_staged_batch` parses a staged batch and stores visits and
  payments as typed Parquet tables partitioned by run date; loading a run
  date again replaces only that partition.
* :func:`write_rolled_tsv` appends a table as TSV files holding at most a
  fixed number of rows each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.plans.refresh import FatalBatchError
from wardstat.schemas import PAYMENT, PAYMENT_FIELDS, VISIT, VISIT_FIELDS
from wardstat.sources import files, staged
from wardstat.sources.sinks import read_jdbc, tsv_lines, write_text


#: NULL in staging text that is read back as it was.
NULL_MARK = "\\N"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def extract_increment(
    visits: DataFrame, payments: DataFrame, staging_dir: str, batch_date: str | dt.date, null: str = ""
) -> None:
    """Write the rows of one extract as staging text under ``record/`` and ``reimburse/``.

    An existing ``staging_dir`` is refused, whatever it holds. NULL is written as ``null``: the empty field, or
    ``NULL_MARK`` where empty ids must be told from missing ones (see :func:`read_extract`).
    """
    if files.exists(visits.sparkSession, staging_dir):
        raise FileExistsError(f"staging folder {staging_dir} exists already")
    day = F.lit(_as_date(batch_date))
    write_text(tsv_lines(visits.filter(F.col("batch_date") == day), VISIT_FIELDS, null), f"{staging_dir}/record")
    write_text(tsv_lines(payments.filter(F.col("batch_date") == day), PAYMENT_FIELDS, null), f"{staging_dir}/reimburse")


def extract_from_database(
    spark: SparkSession,
    url: str,
    visit_table: str,
    payment_table: str,
    staging_dir: str,
    batch_date: str | dt.date,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Extract one increment of database source tables into staging text.

    Both tables are read in parallel (ranges of ``partition_column`` when
    given); the extract-date filter is pushed down to the database.
    """
    options = dict(
        properties=properties,
        partition_column=partition_column,
        lower_bound=lower_bound,
        upper_bound=upper_bound,
        num_partitions=num_partitions,
    )
    visits = read_jdbc(spark, url, visit_table, **options)
    payments = read_jdbc(spark, url, payment_table, **options)
    extract_increment(visits, payments, staging_dir, batch_date)


def read_extract(spark: SparkSession, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """The visits and payments of a staging folder written with ``NULL_MARK``, exactly as they were."""

    def typed(name: str, schema: T.StructType) -> DataFrame:
        fields = staged.read_staged_lines(spark, f"{staging_dir}/{name}").select(F.split("line", "\t", -1).alias("fields"))
        columns = []
        for i, field in enumerate(schema.fields):
            text = F.col("fields")[i]
            plain = F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text)
            columns.append(F.when(text != NULL_MARK, plain).cast(field.dataType).alias(field.name))
        return fields.select(*columns)

    return typed("record", VISIT), typed("reimburse", PAYMENT)


def read_staging(spark: SparkSession, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staged visit and payment lines of a staging folder."""
    return (
        staged.read_staged_lines(spark, f"{staging_dir}/record"),
        staged.read_staged_lines(spark, f"{staging_dir}/reimburse"),
    )


def store_staged_batch(
    visit_lines: DataFrame, payment_lines: DataFrame, root: str, run_date: str | dt.date
) -> None:
    """Parse a staged batch and store ``visits`` and ``payments`` partitioned by run date."""
    bad = staged.first_fatal_line(visit_lines, payment_lines)
    if bad is not None:
        raise FatalBatchError(f"staged batch rejected, nothing stored: {bad}")
    for name, parsed in (
        ("visits", staged.parse_visit_lines(visit_lines)),
        ("payments", staged.parse_payment_lines(payment_lines)),
    ):
        parsed.write.mode("overwrite").parquet(f"{root}/{name}/run_date={_as_date(run_date)}")


def read_stored_batch(spark: SparkSession, root: str, table: str, run_date: str | dt.date) -> DataFrame:
    """Stored visits or payments of one run date (partition-pruned read)."""
    base = VISIT if table == "visits" else PAYMENT
    schema = T.StructType(base.fields + [T.StructField("run_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{root}/{table}").filter(
        F.col("run_date") == F.lit(_as_date(run_date))
    )


def write_rolled_tsv(table: DataFrame, folder: str, rows_per_file: int = 460000, columns: list[str] | None = None) -> None:
    """Append ``table`` to ``folder`` as TSV files of at most ``rows_per_file`` lines each."""
    write_text(tsv_lines(table, columns or VISIT_FIELDS), folder, mode="append", max_rows_per_file=rows_per_file)
