"""Versioned Parquet store for the cumulative per-hospital totals.

Parquet has no upsert, and a path cannot be overwritten while it is read.  So
every state change writes a *new version folder*::

    <root>/v0000000003-<batch_id>/part-*.parquet, _SUCCESS

A version counts as committed only once Spark's job commit has written
``_SUCCESS``; a half-written folder is never read, and the previous version
stays readable until the new one is complete.  Each row carries the batch id
that last changed it (``last_batch_id``), so the merged rows of a batch can be
recovered from its version, and the folder names record every committed batch
id.  The store assumes one writer at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.schemas import TOTALS
from wardstat.sources import files

LAST_BATCH = "last_batch_id"
STORED = T.StructType(TOTALS.fields + [T.StructField(LAST_BATCH, T.StringType())])
_NAME = re.compile(r"^v(\d{10})-(.+)$")
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.=-]+$")


@dataclass(frozen=True)
class Version:
    number: int
    batch_id: str
    path: str


class StateStore:
    """Committed versions of a table (by default the hospital state) under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType = STORED,
        initial: DataFrame | None = None,
    ):
        """``initial`` is the state before any version is committed (for example
        the current totals table); it is read in place, not copied."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial = initial

    def _all(self) -> list[tuple[int, str, str]]:
        out = []
        for name in files.child_dirs(self.spark, self.root):
            m = _NAME.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2), f"{self.root}/{name}"))
        return sorted(out)

    def versions(self) -> list[Version]:
        """Committed versions, oldest first."""
        return [Version(n, b, p) for n, b, p in self._all() if self._committed(p)]

    def _committed(self, path: str) -> bool:
        return files.exists(self.spark, f"{path}/_SUCCESS")

    def latest(self) -> Version | None:
        for n, b, p in reversed(self._all()):
            if self._committed(p):
                return Version(n, b, p)
        return None

    def version_of(self, batch_id: str) -> Version | None:
        for n, b, p in self._all():
            if b == batch_id and self._committed(p):
                return Version(n, b, p)
        return None

    def committed_batches(self) -> list[str]:
        return [v.batch_id for v in self.versions()]

    def read_version(self, version: Version | None) -> DataFrame:
        """Stored rows of a version (with ``last_batch_id``).

        ``None`` stands for the state before the first commit: the initial
        table when one was given, else an empty typed table.
        """
        if version is None:
            if self.initial is not None:
                start = self.initial
                if LAST_BATCH in self.schema.fieldNames() and LAST_BATCH not in start.columns:
                    start = start.withColumn(LAST_BATCH, F.lit(None).cast("string"))
                return start.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(version.path)

    def load(self) -> DataFrame:
        """The latest committed state with the state columns only (the initial table, or
        empty, on a first run)."""
        return self.read_version(self.latest()).select(*[f.name for f in TOTALS.fields])

    def commit(self, state: DataFrame, batch_id: str) -> Version:
        """Write ``state`` as the next version, recording ``batch_id``.

        Rows without ``last_batch_id`` get ``batch_id``.  The folder is new, so
        the write never touches what it may be reading from.
        """
        if not _BATCH_ID.match(batch_id):
            raise ValueError(f"batch id {batch_id!r} may only use letters, digits and _.=-")
        taken = self._all()
        number = (taken[-1][0] + 1) if taken else 1
        path = f"{self.root}/v{number:010d}-{batch_id}"
        if LAST_BATCH in self.schema.fieldNames() and LAST_BATCH not in state.columns:
            state = state.withColumn(LAST_BATCH, F.lit(batch_id))
        rows = state.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows.write.mode("errorifexists").parquet(path)
        return Version(number, batch_id, path)

    def bootstrap(self, initial: DataFrame, batch_id: str = "initial") -> Version:
        """Commit ``initial`` as the first version unless a version already exists."""
        latest = self.latest()
        if latest is not None:
            return latest
        return self.commit(initial.withColumn(LAST_BATCH, F.lit(None).cast("string")), batch_id)

    def marker(self, version: Version, step: str) -> str:
        return f"{version.path}/_{step}_done"

    def step_done(self, version: Version, step: str) -> bool:
        return files.exists(self.spark, self.marker(version, step))

    def mark_step(self, version: Version, step: str) -> None:
        files.touch(self.spark, self.marker(version, step))
