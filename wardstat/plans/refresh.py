"""The batch refresh: staged batch -> totals -> merge into state -> publish -> archive.

Order and recovery:

1. A batch whose id is already committed skips straight to step 4, so a
   replay never counts a batch twice.
2. The batch totals are computed and materialised first; computing them
   parses every staged line, so a fatal line stops the run before any sink
   is written.
3. The merged totals are upserted into a new state version (the commit
   point).  Each row records the batch that last changed it.
4. The serving table is replaced with the indicators of the batch's merged
   hospitals, read back from the committed version, but only while that
   version is the latest one (a late replay must not publish stale numbers).
5. The staged lines are archived under run date and batch id.

Steps 4 and 5 leave a marker in the version folder once done; a restart
after a stop between steps repeats only the missing ones.  Staged input is
never deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.indicators import indicators
from wardstat.operators.merge import conform, merge_into_state
from wardstat.operators.totals import paid_visits, single_pass_totals, today_totals
from wardstat.settings import materialize
from wardstat.sources import staged
from wardstat.sources.sinks import ServingTable, archive_batch
from wardstat.sources.state import LAST_BATCH, StateStore, Version

ALL_STEPS = ("state", "publish", "archive")


class FatalBatchError(ValueError):
    """The staged batch holds a line the parser rejects; nothing was written."""


def batch_totals(visit_lines: DataFrame, payment_lines: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Per-hospital totals of a staged batch, the input of the merge.

    By default only hospitals with both inpatient and outpatient paid visits
    take part (so cumulative totals depend on how batches are cut);
    ``keep_one_sided=True`` uses the one-pass totals that keep the others with
    zeros instead.
    """
    paid = paid_visits(
        staged.parse_visit_lines(visit_lines),
        staged.parse_payment_lines(payment_lines),
        probe_from=staged.staged_ids(visit_lines),
    )
    totals = single_pass_totals(paid).filter(F.col("hospitalid").isNotNull()) if keep_one_sided else today_totals(paid)
    return conform(totals)


def checked_batch_totals(visit_lines: DataFrame, payment_lines: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Batch totals, materialised in the session's shared folder before anything else happens.

    Computing the totals parses every staged line, so a fatal line fails this
    step, before any sink is touched; writing them also cuts the lineage back
    to the text, so later steps read the small per-hospital result.
    """
    try:
        return materialize(batch_totals(visit_lines, payment_lines, keep_one_sided), "batch-totals")
    except PySparkException as err:
        if "fatal staged" in str(err):
            raise FatalBatchError(f"staged batch rejected, nothing written: {err}") from err
        raise


def commit_batch(
    store: StateStore,
    visit_lines: DataFrame,
    payment_lines: DataFrame,
    batch_id: str,
    keep_one_sided: bool = False,
) -> Version:
    """Merge a staged batch into the latest state and commit it as a new version (idempotent)."""
    done = store.version_of(batch_id)
    if done is not None:
        return done
    return commit_totals(store, checked_batch_totals(visit_lines, payment_lines, keep_one_sided), batch_id)


def commit_totals(store: StateStore, today: DataFrame, batch_id: str) -> Version:
    """Merge per-hospital totals into the latest state and commit it as a new version."""
    merged = merge_into_state(store.read_version(store.latest()), today, **{LAST_BATCH: F.lit(batch_id)})
    return store.commit(merged, batch_id)


def merged_rows(store: StateStore, version: Version) -> DataFrame:
    """The rows a batch merged, recovered from the version it committed."""
    rows = store.read_version(version).filter(F.col(LAST_BATCH) == F.lit(version.batch_id))
    return conform(rows)


def publish_batch(store: StateStore, version: Version, serving: ServingTable) -> bool:
    """Replace the serving table with the batch's indicators; False when not the latest version."""
    latest = store.latest()
    if latest is None or latest.number != version.number:
        return False
    if not store.step_done(version, "publish"):
        serving.write(indicators(merged_rows(store, version)))
        store.mark_step(version, "publish")
    return True


def archive_staged(
    store: StateStore,
    version: Version,
    visit_lines: DataFrame,
    payment_lines: DataFrame,
    archive_root: str,
    run_date: str | dt.date,
) -> None:
    if not store.step_done(version, "archive"):
        archive_batch(visit_lines, payment_lines, archive_root, run_date, version.batch_id)
        store.mark_step(version, "archive")


def batch_refresh(
    store: StateStore,
    visit_lines: DataFrame,
    payment_lines: DataFrame,
    serving: ServingTable,
    archive_root: str,
    batch_id: str,
    run_date: str | dt.date,
    steps: Sequence[str] = ALL_STEPS,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Run one staged batch end to end and return the state afterwards.

    ``steps`` runs a prefix of the refresh (for example only ``("state",)``);
    running again with all steps completes what is missing.
    """
    unknown = set(steps) - set(ALL_STEPS)
    if unknown:
        raise ValueError(f"unknown steps {sorted(unknown)}")
    version = store.version_of(batch_id)
    if version is None:
        if "state" not in steps:
            raise ValueError(f"batch {batch_id!r} is not committed yet")
        version = commit_batch(store, visit_lines, payment_lines, batch_id, keep_one_sided)
    if "publish" in steps:
        publish_batch(store, version, serving)
    if "archive" in steps:
        archive_staged(store, version, visit_lines, payment_lines, archive_root, run_date)
    return store.load()


def merge_and_publish(
    store: StateStore,
    visit_lines: DataFrame,
    payment_lines: DataFrame,
    serving: ServingTable,
    batch_id: str,
) -> DataFrame:
    """The analytics job: merge the batch into the state, publish its indicators, return them."""
    version = commit_batch(store, visit_lines, payment_lines, batch_id)
    publish_batch(store, version, serving)
    return serving.read(store.spark)


def publish_state(store: StateStore, serving: ServingTable) -> DataFrame:
    """Replace the serving table with indicators of every hospital in the latest state."""
    serving.write(indicators(store.load()))
    return serving.read(store.spark)
