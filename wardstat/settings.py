"""Where jobs keep their files, taken from the Spark session.

Jobs that write (state versions, serving table, archive, staging) and jobs that
cut lineage keep their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  A folder is created only when the setting is unset
and Spark runs in local mode; a cluster must name a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Whether Spark removes a query's shuffle files once it has ended, not when its plan is garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session, set up for local runs when missing."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors before running this job"
            )
        configured = tempfile.mkdtemp(prefix="wardstat-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/wardstat-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only once
    (a checkpoint of an uncached plan computes it a second time to write it).
    """
    return _written(df, fresh_dir(df.sparkSession, purpose))


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``materialize`` for results that only this block needs; their folders are removed at its end."""
    made: list[str] = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        made.append(fresh_dir(spark, purpose))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
