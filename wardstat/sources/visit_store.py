"""Visits and payments stored by visit id, so that joining them moves no rows.

Both tables are written in the same number of buckets of the visit id and sorted by it.  A join or an
aggregation on the id then reads matching buckets side by side, without a shuffle.  That pays off where many
queries join the same history.

Each build writes new folders and points the catalog's tables to them; folders of earlier builds stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.skew import hot_keys
from wardstat.operators.totals import paid_visits

KEY = "recordid"
BUCKETS = 64
#: Tasks that write the rows of a frequent id.
SPREAD = 16


class VisitStore:
    """Two bucketed tables, ``<name>_visits`` and ``<name>_payments``, with their files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str, buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.buckets = buckets
        #: Very frequent ids of the stored visits, once a build has found them.
        self.frequent_visits: list | None = None

    def build(self, visits: DataFrame, payments: DataFrame) -> None:
        """Store all rows of both tables with all their columns, in place of an earlier build.

        One task writes a bucket, so there are few files.  Missing and very frequent ids are spread over several.
        """
        folder = f"{self.root}/{uuid.uuid4().hex[:12]}"
        found = {}
        for kind, rows in (("visits", visits), ("payments", payments)):
            found[kind] = hot_keys(rows, KEY)
            frequent = F.col(KEY).isNull() | F.coalesce(F.col(KEY).isin(found[kind]), F.lit(False))
            part = F.when(frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
            dealt = rows.repartition(self.buckets, F.pmod(F.hash(KEY), F.lit(self.buckets)), part)
            stored = dealt.write.mode("overwrite").format("parquet").bucketBy(self.buckets, KEY).sortBy(KEY)
            stored.option("path", f"{folder}/{kind}").saveAsTable(f"{self.name}_{kind}")
        self.frequent_visits = found["visits"]

    def visits(self) -> DataFrame:
        return self.spark.table(f"{self.name}_visits")

    def payments(self) -> DataFrame:
        return self.spark.table(f"{self.name}_payments")

    def paid_visits(self) -> DataFrame:
        """Every visit row that has a payment, with the total of all its payments, from the stored tables alone.

        The stored visits are searched for very frequent ids only if this object has not built the store.
        """
        visits = self.visits()
        return paid_visits(visits, self.payments(), hot=self.frequent_visits).select(*visits.columns, "allrecost")
