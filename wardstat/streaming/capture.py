"""Payments captured within eight weeks of their visit, by a join of two streams.

Visits and payments are both read as file streams from the landing folder of
:mod:`wardstat.streaming.extracts`.  Spark keeps unmatched rows in its state store
until the watermark shows that their window has passed, so the state holds the last
``days + LATENESS_DAYS`` days of extracts, however long the history is.  Each matching
visit and payment is appended once; sums are taken when the result is read.

Files must land in the order of their dates: an extract more than ``LATENESS_DAYS``
older than the newest one of both streams is ignored.  ``land_extracts`` sets the files'
times accordingly.  On object stores that ignore set times, land extracts one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstat.functions.columns import money_total
from wardstat.schemas import MONEY, PAYMENT_EXTRACT, VISIT_EXTRACT
from wardstat.streaming.extracts import ANY_AGE

CAPTURE_DAYS = 56
LATENESS_DAYS = 7
#: Landed extracts have one file per table, so both streams move on by as many weeks.
FILES_PER_TRIGGER = 24

#: A visit row is known by its place in the landed files, so equal rows stay apart.
PLACE = ["visit_file", "visit_row"]
VISIT_COLUMNS = ["recordid", "hospitalid", "batch_date", "allcost"]
MATCH = T.StructType(
    [
        T.StructField("visit_file", T.StringType()),
        T.StructField("visit_row", T.LongType()),
        *[VISIT_EXTRACT[name] for name in VISIT_COLUMNS],
        T.StructField("recost", MONEY),
    ]
)


def _stream(spark: SparkSession, path: str, schema: T.StructType, time: str, per_trigger: int) -> DataFrame:
    """Landed rows with their extract's date as event time in column ``time``."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).option("maxFileAge", ANY_AGE).parquet(path)
    place = F.col("_metadata.file_name").alias("visit_file"), F.col("_metadata.row_index").alias("visit_row")
    return rows.select("*", *place, F.col("batch_date").cast("timestamp").alias(time)).withWatermark(time, f"{LATENESS_DAYS} days")


def start_payment_capture(
    spark: SparkSession, landing: str, target: str, checkpoint: str, days: int = CAPTURE_DAYS, per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Append each pair of a visit row and a payment that arrived up to ``days`` after it to ``target``.

    Offsets and state are checkpointed and the file sink keeps its own log, so a
    restart neither loses nor repeats a pair.
    """
    visits = _stream(spark, f"{landing}/visits", VISIT_EXTRACT, "visited", per_trigger).select(*PLACE, *VISIT_COLUMNS, "visited")
    payments = _stream(spark, f"{landing}/payments", PAYMENT_EXTRACT, "paid", per_trigger).select(
        F.col("recordid").alias("paid_id"), F.col("batch_date").alias("paid_on"), "recost", "paid"
    )
    # The dates decide. The times tell Spark when state can go, with a day to spare for clock changes.
    matches = (
        (F.col("recordid") == F.col("paid_id"))
        & F.date_diff("paid_on", "batch_date").between(0, days)
        & F.expr(f"paid >= visited - INTERVAL 1 DAY AND paid <= visited + INTERVAL {days + 1} DAYS")
    )
    return (
        visits.join(payments, matches)
        .select(*MATCH.fieldNames())
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .queryName("payment_capture")
        .trigger(availableNow=True)
        .start()
    )


def read_captured(spark: SparkSession, target: str) -> DataFrame:
    """Each visit row that has captured payments, with their sum so far."""
    pairs = spark.read.schema(MATCH).parquet(target)
    sums = pairs.groupBy(*PLACE, *VISIT_COLUMNS).agg(money_total(F.sum("recost")).alias("allrecost"))
    return sums.select(*VISIT_COLUMNS, "allrecost")
