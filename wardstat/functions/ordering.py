"""Consecutive positions in a global order, without a one-partition window.

A window with no partition key sends the whole table to one task.  Instead,
the table is range-sorted across partitions, each row takes its position
inside its partition, and each partition adds the number of rows in the
partitions before it (a table with one row per partition, small enough to
broadcast whatever the data size).  The sorted table is written once to the
shared folder, so positions come from one fixed partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.settings import materialize


def row_numbers(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based position column ``name`` following ``order`` (make it a total order)."""
    ordered = materialize(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        ),
        "row-numbers",
    )
    per_partition = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_partition.select("_pid", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)
    return ordered.join(F.broadcast(offsets), "_pid").select(*df.columns, position.alias(name))
