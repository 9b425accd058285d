"""The periodic job from the source tables to the state: extract, merge, publish, archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.merge import conform
from wardstat.operators.totals import weekly_today_totals
from wardstat.plans import refresh, staging
from wardstat.settings import materialize
from wardstat.sources import files
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import StateStore


def refresh_from_source(
    store: StateStore,
    visits: DataFrame,
    payments: DataFrame,
    staging_root: str,
    serving: ServingTable,
    archive_root: str,
    day: dt.date,
) -> DataFrame:
    """Extract the rows of one date, merge them into the state, publish and archive; returns the state.

    A step that fails stops the run. Running a date again completes what is missing and changes nothing
    else. The date's staging folder stays.
    """
    batch_id, folder = f"extract-{day}", f"{staging_root}/{day}"
    version = store.version_of(batch_id)
    if version is None:
        if not files.exists(store.spark, f"{folder}/reimburse/_SUCCESS"):
            staging.extract_increment(visits, payments, folder, day, staging.NULL_MARK)
        rows, paid = (t.withColumn("batch_date", F.lit(day)) for t in staging.read_extract(store.spark, folder))
        version = refresh.commit_totals(store, materialize(conform(weekly_today_totals(rows, paid)), "extract-totals"), batch_id)
    refresh.publish_batch(store, version, serving)
    refresh.archive_staged(store, version, *staging.read_staging(store.spark, folder), archive_root, day)
    return store.load()
