"""A batch refresh that loses no visit whose payments come in a later batch.

The plain refresh counts a visit only with payments of its own batch.  This one
carries visits and payments forward.  Each batch's parsed visits and its payment
totals per visit are stored once and never rewritten.  A new batch then changes
the totals in three ways:

1. its visits count if any payment for them has arrived, now or earlier;
2. earlier visits count from their first payment on;
3. further payments add to the reimbursement of visits that count already.

Only the rows of those visits enter the aggregation, so a run costs one read of
the stored ids and a small join, not a new count of the whole history.  How the
lines are cut into batches does not change the last state.

The state after a run is the first state plus the totals of everything counted so
far (NULL in the first state stays NULL).  These totals are kept apart from it,
because a sum without values so far gets one when a value arrives.  A batch is
part of the state once its state version is committed.  What a stopped run stored
before that is ignored and written anew.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.columns import money_total
from wardstat.operators.merge import KEY, apply_batch_totals, conform
from wardstat.operators.skew import spread_join
from wardstat.operators.totals import single_pass_totals, visit_reimbursed_totals
from wardstat.plans.refresh import FatalBatchError, publish_batch
from wardstat.schemas import INPATIENT, MEASURES, MONEY_TOTAL, OUTPATIENT, TOTALS, VISIT
from wardstat.settings import materialize
from wardstat.sources import staged
from wardstat.sources.sinks import ServingTable
from wardstat.sources.state import LAST_BATCH, StateStore, Version

COUNTED_FIELDS = ["recordid", "hospitalid", "flag", "starttime", "endtime", "allcost", "isrecovery"]
CARRIED_VISIT = T.StructType([VISIT[name] for name in COUNTED_FIELDS])
CARRIED_PAYMENT = T.StructType([VISIT["recordid"], T.StructField("allrecost", MONEY_TOTAL)])


def _total(totals: DataFrame) -> DataFrame:
    """One row per hospital; missing values are skipped."""
    return conform(totals.groupBy(KEY).agg(*[F.sum(m).alias(m) for m in MEASURES]))


class CarryingRefresh:
    """Refreshes the state in ``store`` and keeps what later batches need under ``root``."""

    def __init__(self, store: StateStore, root: str) -> None:
        self.store = store
        self.visits = StateStore(store.spark, f"{root}/visits", CARRIED_VISIT)
        self.payments = StateStore(store.spark, f"{root}/payments", CARRIED_PAYMENT)
        self.totals = StateStore(store.spark, f"{root}/totals", TOTALS)

    def _stored(self, kept: StateStore, batches: list[str]) -> DataFrame:
        """Rows of the given batches; the last complete write of each counts."""
        paths = {v.batch_id: v.path for v in kept.versions() if v.batch_id in batches}
        if not paths:
            return self.store.spark.createDataFrame([], kept.schema)
        return self.store.spark.read.schema(kept.schema).parquet(*paths.values())

    def _change(self, visits: DataFrame, payments: DataFrame, earlier: list[str]) -> DataFrame:
        """What a batch adds to the totals of each hospital."""
        old_visits, old_payments = self._stored(self.visits, earlier), self._stored(self.payments, earlier)
        concerned = visits.select("recordid").union(payments.select("recordid")).distinct()
        before = materialize(
            old_payments.join(concerned, "recordid", "left_semi").groupBy("recordid").agg(money_total(F.sum("allrecost")).alias("allrecost")),
            "earlier-payments",
        )
        so_far = before.unionByName(payments).groupBy("recordid").agg(money_total(F.sum("allrecost")).alias("allrecost"))
        new = spread_join(visits, so_far, ["recordid"])

        late = payments.join(before.select("recordid", F.lit(True).alias("again")), "recordid", "left")
        old = spread_join(old_visits, late, ["recordid"])
        first = single_pass_totals(new.unionByName(old.where("again is null").drop("again")))

        def further(flag: int, name: str):
            return F.sum(F.when(F.col("flag") == flag, F.col("allrecost"))).alias(name)

        more = old.where("again").groupBy(KEY).agg(further(INPATIENT, "hreimburse"), further(OUTPATIENT, "oreimburse"))
        return _total(first.unionByName(more, allowMissingColumns=True)).where(F.col(KEY).isNotNull())

    def _commit(self, visit_lines: DataFrame, payment_lines: DataFrame, batch_id: str) -> Version:
        earlier, latest = self.store.committed_batches(), self.store.latest()
        try:
            visits = self.visits.read_version(self.visits.commit(staged.parse_visit_lines(visit_lines), batch_id))
            paid = visit_reimbursed_totals(staged.parse_payment_lines(payment_lines)).where("recordid is not null")
            payments = self.payments.read_version(self.payments.commit(paid, batch_id))
        except PySparkException as err:
            if "fatal staged" in str(err):
                raise FatalBatchError(f"staged batch rejected, the state is unchanged: {err}") from err
            raise
        change = materialize(self._change(visits, payments, earlier), "batch-change")
        counted = self._stored(self.totals, [latest.batch_id] if latest else [])
        total = self.totals.read_version(self.totals.commit(_total(counted.unionByName(change)), batch_id))

        state = apply_batch_totals(self.store.read_version(None), total.fillna(0, ["hday"]))
        touched = change.select(KEY, F.lit(batch_id).alias("_now"))
        previous = self.store.read_version(latest).select(KEY, LAST_BATCH)
        tagged = state.join(touched, KEY, "left").join(previous, KEY, "left")
        return self.store.commit(tagged.withColumn(LAST_BATCH, F.coalesce("_now", LAST_BATCH)), batch_id)

    def refresh(self, visit_lines: DataFrame, payment_lines: DataFrame, batch_id: str, serving: ServingTable) -> DataFrame:
        """Run one staged batch and return the state after it; a batch that is part of the state changes nothing.

        The serving table then holds the indicators of the hospitals that the batch changed.
        """
        version = self.store.version_of(batch_id) or self._commit(visit_lines, payment_lines, batch_id)
        publish_batch(self.store, version, serving)
        return conform(self.store.read_version(version))
