"""Sinks: the serving table, the dated archive of staged lines, TSV text and JDBC.

* The serving table is replaced as a whole on every publish.
* The archive is Parquet partitioned by ``run_date`` and ``batch_id``;
  re-archiving a batch replaces its whole folder, so lines of a kind that the
  rerun no longer has go too, and other dates and batches stay.
* The serving history keeps one table of indicators per batch id; publishing
  a batch again replaces only its own.
* TSV text is written with Spark's text writer: no header, no quoting, NULL
  as the empty field; values holding a tab or line break fail the job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import tsv_field
from wardstat.sources.staged import PAYMENT_KIND, VISIT_KIND

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ServingTable:
    """Where indicators are published: a Parquet folder, or a JDBC table when ``url`` is set."""

    path: str | None = None
    url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)

    def write(self, df: DataFrame) -> None:
        if self.url:
            df.write.mode("overwrite").option("truncate", "true").jdbc(
                self.url, self.table, properties=dict(self.properties)
            )
        else:
            df.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class ServingHistory:
    """Every published table of indicators, kept in a Parquet folder under the id of its batch."""

    path: str

    def publish(self, snapshots: DataFrame) -> None:
        """Store snapshots (told apart by ``batch_id``); one that exists is replaced, all others stay."""
        by_batch = snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_batch.partitionBy("batch_id").parquet(self.path)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All snapshots; ``schema`` is that of the published rows."""
        return spark.read.schema(schema).parquet(self.path).select(*schema.fieldNames())


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def staged_lines_by_kind(visit_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Both staged line sets as one (kind, line) table."""
    return visit_lines.select(F.lit(VISIT_KIND).alias("kind"), "line").unionByName(
        payment_lines.select(F.lit(PAYMENT_KIND).alias("kind"), "line")
    )


def archive_batch(
    visit_lines: DataFrame, payment_lines: DataFrame, root: str, run_date: str | dt.date, batch_id: str
) -> None:
    """Archive a staged batch under its run date and batch id; a rerun replaces only that batch."""
    lines = staged_lines_by_kind(visit_lines, payment_lines).select("line", "kind")
    lines.write.mode("overwrite").parquet(f"{root}/run_date={_as_date(run_date)}/batch_id={batch_id}")


def read_archive(spark: SparkSession, root: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Archived lines (kind, run_date, batch_id, line), optionally of one run date only."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(_as_date(run_date)))
    return df.select("kind", "run_date", "batch_id", "line")


def _checked(text: Column, name: str) -> Column:
    bad = text.rlike("[\t\r\n]")
    return F.when(bad, F.raise_error(F.lit(f"value of {name} holds a tab or line break"))).otherwise(text)


def tsv_lines(df: DataFrame, columns: list[str] | None = None, null: str = "") -> DataFrame:
    """Each row as one tab-separated ``line`` of the given columns, in order, with ``null`` for NULL."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [_checked(tsv_field(c, types[c], null), c) for c in columns]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists", max_rows_per_file: int | None = None) -> None:
    """Write a ``line`` column as text files; optionally cap the lines per file."""
    writer = lines.write.mode(mode)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.text(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a database table in parallel: by ranges of a column, or one task per predicate."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
