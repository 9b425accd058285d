"""Structured Streaming over arriving weekly extracts.

Landing layout (written by :func:`land_extract` or any producer that follows it)::

    <landing>/visits/batch_date=YYYY-MM-DD/*.parquet
    <landing>/payments/batch_date=YYYY-MM-DD/*.parquet
    <landing>/arrivals/YYYY-MM-DD.json        one row {"batch_date": ...}

An extract's data folders are written first and its arrival file last, so
an arrival always names complete data.  The streaming queries read the
*arrival* folder as a file stream (``maxFilesPerTrigger`` = 1 gives one
extract per micro-batch, in arrival order) and, inside ``foreachBatch``, read
the named extracts' rows with partition pruning.  Per-micro-batch results go
to versioned stores whose version names carry the extract's date, so an extract
that comes again, after a failure, a restart or with a new checkpoint, is
recognised and skipped, and one that comes weeks late is counted like any other.

A payment joins the visits of its own extract only (``streaming_hospital_totals``,
``streaming_state_upsert``), so the composition of a micro-batch never
changes a result as long as each extract is whole inside one micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstat.operators.merge import KEY, conform
from wardstat.operators.skew import hot_keys
from wardstat.operators.totals import weekly_hospital_totals, weekly_today_totals
from wardstat.plans.refresh import commit_totals, publish_batch
from wardstat.schemas import MEASURES, PAYMENT_EXTRACT, TOTALS, VISIT, VISIT_EXTRACT
from wardstat.sources import files, staged
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import StateStore

#: Files are read however old they are; the file stream would leave out those a week older than the newest.
ANY_AGE = "36500d"

ARRIVAL = T.StructType([T.StructField("batch_date", T.DateType())])


# --- landing -----------------------------------------------------------------


def _write_arrival(spark: SparkSession, landing: str, day: dt.date) -> None:
    path = f"{landing}/arrivals/{day.isoformat()}.json"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(json.dumps({"batch_date": day.isoformat()}) + "\n", "utf-8"))
    out.close()


def land_extracts(visits: DataFrame, payments: DataFrame, landing: str) -> list[dt.date]:
    """Land whole extracts of the source tables and announce each one, oldest first.

    Data of all extracts is written in one partitioned write per table, one file
    per extract however large the table is, so that streams take as few steps; then
    one small arrival file per extract date is created.  Streams read files by
    modification time, so the data files get times in the order of their dates.
    Returns the dates.
    """
    spark = visits.sparkSession
    for name, df in (("visits", visits), ("payments", payments)):
        (
            df.repartition("batch_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_date")
            .parquet(f"{landing}/{name}")
        )
    days = sorted(r["batch_date"] for r in visits.select("batch_date").union(payments.select("batch_date")).distinct().collect())
    landed_at = int(time.time() * 1000)
    for i, day in enumerate(days):
        for name in ("visits", "payments"):
            files.set_times(spark, f"{landing}/{name}/batch_date={day.isoformat()}", landed_at + i)
        _write_arrival(spark, landing, day)
    return days


def arrivals(spark: SparkSession, landing: str, per_trigger: int = 1) -> DataFrame:
    """Stream of arrived extract dates."""
    return (
        spark.readStream.schema(ARRIVAL)
        .option("maxFilesPerTrigger", per_trigger)
        .option("maxFileAge", ANY_AGE)
        .json(f"{landing}/arrivals")
    )


def _dates(batch: DataFrame) -> list[dt.date]:
    """Extract dates named by one micro-batch of arrivals (at most ``per_trigger`` rows)."""
    return sorted({r["batch_date"] for r in batch.select("batch_date").collect()})


def landed(spark: SparkSession, landing: str, table: str, dates: list[dt.date]) -> DataFrame:
    """Rows of the given extracts of a landed table (partition-pruned read)."""
    schema = VISIT_EXTRACT if table == "visits" else PAYMENT_EXTRACT
    root = f"{landing}/{table}"
    folders = [f"{root}/batch_date={d.isoformat()}" for d in dates]
    present = [f for f in folders if files.exists(spark, f)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*present)


def repeated_visits(spark: SparkSession, landing: str) -> list:
    """Visit ids that hold a large share of the landed rows, looked up once for a whole stream.

    An id missed because it is frequent in one extract only has few rows compared with the whole table.
    """
    if not files.exists(spark, f"{landing}/visits"):
        return []
    return hot_keys(spark.read.schema(VISIT_EXTRACT).parquet(f"{landing}/visits"), "recordid")


def _run(batches: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    return (
        batches.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def _tag(day: dt.date) -> str:
    """The name under which a store keeps what an extract added."""
    return f"extract-{day.isoformat()}"


# --- per-hospital totals kept current ---------------------------------------------

def add_extract(spark: SparkSession, landing: str, store: StateStore, day: dt.date, hot: list | None = None) -> None:
    """Store the totals of an extract, unless the store has them."""
    if store.version_of(_tag(day)) is None:
        rows = landed(spark, landing, "visits", [day]), landed(spark, landing, "payments", [day])
        store.commit(weekly_hospital_totals(*rows, hot), _tag(day))


def start_hospital_totals(
    spark: SparkSession, landing: str, store_root: str, checkpoint: str, per_trigger: int = 1
) -> StreamingQuery:
    """Keep per-hospital totals of all arrived extracts (payments within their extract).

    Each extract's totals are written once under its date and never rewritten; reading adds them up.
    """
    store, hot = StateStore(spark, store_root, TOTALS), repeated_visits(spark, landing)

    def handle(batch: DataFrame, epoch: int) -> None:
        for day in _dates(batch):
            add_extract(spark, landing, store, day, hot)

    return _run(arrivals(spark, landing, per_trigger), handle, checkpoint, "hospital_totals")


def read_hospital_totals(spark: SparkSession, store_root: str) -> DataFrame:
    """The sums of all extracts' totals; NULL entries are skipped, a NULL key is its own hospital."""
    versions = StateStore(spark, store_root, TOTALS).versions()
    if not versions:
        return spark.createDataFrame([], TOTALS)
    weekly = spark.read.schema(TOTALS).parquet(*[v.path for v in versions])
    return conform(weekly.groupBy(KEY).agg(*[F.sum(m).alias(m) for m in MEASURES]))


# --- the cumulative state, merged per extract -----------------------------------------


def merge_extract(
    spark: SparkSession, landing: str, store: StateStore, serving: ServingTable, day: dt.date, hot: list | None = None
) -> None:
    """Merge an extract into the stored state as a new version and republish.

    The merge input is the hospitals with both visit types paid in the extract.
    An extract already committed is not merged again; its indicators are
    published if that has not happened yet and it is still the latest version.
    """
    tag = _tag(day)
    version = store.version_of(tag)
    if version is None:
        rows = landed(spark, landing, "visits", [day]), landed(spark, landing, "payments", [day])
        version = commit_totals(store, weekly_today_totals(*rows, hot), tag)
    publish_batch(store, version, serving)


def start_state_upsert(
    spark: SparkSession,
    landing: str,
    store: StateStore,
    serving: ServingTable,
    checkpoint: str,
    per_trigger: int = 1,
) -> StreamingQuery:
    """Merge each arriving extract into the stored state and republish indicators.

    Each extract is committed as a new state version named after its date
    (see :func:`merge_extract`), so one that comes again changes nothing.
    """
    hot = repeated_visits(spark, landing)

    def handle(batch: DataFrame, epoch: int) -> None:
        for day in _dates(batch):
            merge_extract(spark, landing, store, serving, day, hot)

    return _run(arrivals(spark, landing, per_trigger), handle, checkpoint, "state_upsert")


# --- staged text files into a typed table --------------------------------------------


def start_staged_ingest(spark: SparkSession, staging_dir: str, target: str, checkpoint: str) -> StreamingQuery:
    """Parse staged visit text files as they land and append them to a typed Parquet table.

    The file source reads each new file once (its offsets are checkpointed)
    and the Parquet sink commits files through its own log, so every file is
    ingested exactly once across restarts; a fatal line fails the query.
    """
    lines = spark.readStream.schema("value string").option("maxFileAge", ANY_AGE).text(staging_dir).withColumnRenamed("value", "line")
    return (
        staged.parse_visit_lines(lines)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .queryName("staged_ingest")
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(VISIT).parquet(target)
