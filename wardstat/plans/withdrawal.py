"""Batches that can be taken back out of the cumulative state.

Subtracting a batch's totals would not undo it: a NULL that it brought stays, and
so do hospitals that only it had.  So each batch's merge input is stored beside the
state, and a withdrawal derives the state again from the first one and the inputs of
all batches that are left.  These are a few rows per hospital and batch; staged lines
are not read again.

The state versions are the record of what counts: a version named after a batch adds
it, one named ``withdraw=<batch>`` takes it out, and afterwards it may come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.indicators import indicators
from wardstat.operators.merge import KEY, apply_batch_totals, conform
from wardstat.plans.refresh import checked_batch_totals, commit_totals, merged_rows
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import LAST_BATCH, STORED, StateStore, Version

WITHDRAWN = "withdraw="


class RevocableRefresh:
    """Refreshes the state in ``store`` and keeps every batch's totals under ``root``."""

    def __init__(self, store: StateStore, root: str) -> None:
        self.store = store
        self.totals = StateStore(store.spark, f"{root}/batch-totals", STORED)

    def counted(self) -> dict[str, Version]:
        """The batches that are part of the state, in the order they came, with their state versions."""
        counted: dict[str, Version] = {}
        for version in self.store.versions():
            if version.batch_id.startswith(WITHDRAWN):
                counted.pop(version.batch_id.removeprefix(WITHDRAWN), None)
            else:
                counted[version.batch_id] = version
        return counted

    def refresh(self, visit_lines: DataFrame, payment_lines: DataFrame, batch_id: str, serving: ServingTable) -> DataFrame:
        """Merge a staged batch, unless it is part of the state, publish it and return the state."""
        if batch_id.startswith(WITHDRAWN):
            raise ValueError(f"batch id {batch_id!r} is kept for withdrawals")
        if batch_id not in self.counted():
            totals = self.totals.commit(checked_batch_totals(visit_lines, payment_lines), batch_id)
            commit_totals(self.store, conform(self.totals.read_version(totals)), batch_id)
        self._publish(serving)
        return self.store.load()

    def withdraw(self, batch_id: str, serving: ServingTable) -> DataFrame:
        """Take a batch out of the state, publish without it and return the state.

        A batch that is not part of the state changes nothing.
        """
        left = self.counted()
        if left.pop(batch_id, None):
            self.store.commit(self._without(list(left)), WITHDRAWN + batch_id)
        self._publish(serving)
        return self.store.load()

    def _without(self, left: list[str]) -> DataFrame:
        """The state that the batches in ``left`` alone give, each hospital with the last batch that merged it."""
        spark = self.store.spark
        paths = {v.batch_id: v.path for v in self.totals.versions() if v.batch_id in left}
        totals = spark.read.schema(STORED).parquet(*paths.values()) if paths else spark.createDataFrame([], STORED)
        order = spark.createDataFrame(list(enumerate(left)), f"place int, {LAST_BATCH} string")
        last = totals.join(order, LAST_BATCH).groupBy(KEY).agg(F.max_by(LAST_BATCH, "place").alias(LAST_BATCH))
        return apply_batch_totals(self.store.read_version(None), totals).join(last, KEY, "left")

    def _publish(self, serving: ServingTable) -> None:
        """Replace the serving table with the hospitals of the last batch that counts, once per state version."""
        latest = self.store.latest()
        if latest is None or self.store.step_done(latest, "publish"):
            return
        counted = self.counted()
        batch_id = next(reversed(counted), None)
        rows = merged_rows(self.store, Version(latest.number, batch_id or "", latest.path))
        serving.write(indicators(rows))
        self.store.mark_step(latest, "publish")
