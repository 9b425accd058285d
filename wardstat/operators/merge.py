"""Merging batch totals into the cumulative per-hospital state.

The state keeps only additive sums and counts, so batches merge by addition and
ratios are recomputed afterwards.  Keys must be unique and non-NULL in the
state (``validate_state`` checks this); under that rule a left join gives the
matched, new and history-only cases in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.totals import weekly_today_totals
from wardstat.schemas import MEASURES, TOTALS

KEY = "hospitalid"


def conform(totals: DataFrame) -> DataFrame:
    """Columns in state order with the state types."""
    return totals.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOTALS.fields])


def _typed(name: str, c: Column) -> Column:
    return c.cast(TOTALS[name].dataType).alias(name)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(F.col(KEY), *[F.col(m).alias(prefix + m) for m in MEASURES])


def matched_history_totals(today: DataFrame, history: DataFrame) -> DataFrame:
    """Hospitals of today also in history: each measure is today + history (NULL-propagating)."""
    joined = _prefixed(today, "t_").join(_prefixed(history, "h_"), KEY, "inner")
    return joined.select(KEY, *[_typed(m, F.col("t_" + m) + F.col("h_" + m)) for m in MEASURES])


def first_seen_hospitals(today: DataFrame, history: DataFrame, null_aware: bool = True) -> DataFrame:
    """Hospitals of today that history has never seen (exact key comparison).

    With ``null_aware`` this keeps the meaning of ``NOT IN``: one NULL key in
    history means no hospital can be shown to be new, so the result is
    empty.  That is decided by a one-row probe of history; the rows
    themselves come from an anti join, which needs no broadcast of history.
    """
    if null_aware and history.filter(F.col(KEY).isNull()).limit(1).count() > 0:
        return conform(today.limit(0))
    return conform(today.join(history.select(KEY), KEY, "left_anti"))


def merge_totals(today: DataFrame, history: DataFrame) -> DataFrame:
    """Today's hospitals after merging: matched ones add up, new ones enter as they are.

    Hospitals only in history are not returned (they are kept by the upsert).
    """
    hist = _prefixed(history, "h_").withColumn("_in_history", F.lit(True))
    joined = _prefixed(today, "t_").join(hist, KEY, "left")
    matched = F.col("_in_history").isNotNull()
    return joined.select(
        KEY,
        *[
            _typed(m, F.when(matched, F.col("t_" + m) + F.col("h_" + m)).otherwise(F.col("t_" + m)))
            for m in MEASURES
        ],
    )


def merge_totals_union(today: DataFrame, history: DataFrame) -> DataFrame:
    """The literal form of :func:`merge_totals`: matched rows and new rows, as a distinct union."""
    return matched_history_totals(today, history).unionByName(first_seen_hospitals(today, history)).distinct()


def merge_into_state(state: DataFrame, today: DataFrame, **marks: Column) -> DataFrame:
    """The whole state after a merge in one aggregation: today's hospitals added, all others unchanged.

    Each hospital has at most one row on either side. ``marks`` are further columns of ``state`` with the
    values that today's hospitals get.
    """
    now = today.select(KEY, *MEASURES, *[value.alias(mark) for mark, value in marks.items()], F.lit(1).alias("_today"))
    both = state.select(KEY, *MEASURES, *marks, F.lit(0).alias("_today")).unionByName(now)
    latest = [F.max_by(mark, "_today").alias(mark) for mark in marks]
    return both.groupBy(KEY).agg(*[_typed(m, _null_propagating_sum(m)) for m in MEASURES], *latest)


def upsert_totals(state: DataFrame, merged: DataFrame) -> DataFrame:
    """New state: merged rows replace their hospitals, other state rows stay unchanged."""
    kept = state.join(merged.select(KEY), KEY, "left_anti")
    return conform(kept).unionByName(conform(merged))


def _null_propagating_sum(m: str) -> Column:
    return F.when(F.max(F.col(m).isNull()), F.lit(None)).otherwise(F.sum(m))


def apply_batch_totals(state: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """State after merging and upserting several batches' totals, one batch at a time.

    ``batch_totals`` holds the merge inputs of any number of batches (one row
    per batch and hospital).  Replaying them batch after batch is a loop of
    Spark jobs.  Because a merge only adds (NULL-propagating) and an upsert
    only replaces touched hospitals, the result has a closed form: for each
    hospital, its state row plus the sum of its batch rows.  That is one
    aggregation and one join, whatever the number of batches, and the order
    of the batches does not matter.  Extra state columns are dropped.
    """
    deltas = (
        batch_totals.groupBy(KEY)
        .agg(*[_null_propagating_sum(m).alias(m) for m in MEASURES])
        .withColumn("_in_batches", F.lit(True))
    )
    hist = _prefixed(state, "h_").withColumn("_in_history", F.lit(True))
    joined = deltas.join(hist, KEY, "full_outer")
    in_b, in_h = F.col("_in_batches").isNotNull(), F.col("_in_history").isNotNull()
    return joined.select(
        KEY,
        *[
            _typed(
                m,
                F.when(in_b & in_h, F.col(m) + F.col("h_" + m))
                .when(in_b, F.col(m))
                .otherwise(F.col("h_" + m)),
            )
            for m in MEASURES
        ],
        in_b.alias("_touched"),
    )


def rebuild_state(visits: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """Final state after merging every extract of the source tables, in date order, into history."""
    return apply_batch_totals(history, weekly_today_totals(visits, payments)).drop("_touched")


def states_after_batches(state: DataFrame, batch_totals: DataFrame, order: str = "batch_date") -> DataFrame:
    """The state row of each hospital right after each batch that merged it.

    ``batch_totals`` holds the merge inputs of all batches, told apart by the column ``order``.  One running
    sum per hospital replaces a merge per batch; from a NULL on, a measure stays NULL.
    """
    so_far = Window.partitionBy(KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [
        F.when(F.max(F.col(m).isNull()).over(so_far), F.lit(None)).otherwise(F.sum(m).over(so_far)).alias(m) for m in MEASURES
    ]
    first = _prefixed(state, "h_").withColumn("_in_history", F.lit(True))
    joined = batch_totals.select(order, KEY, *running).join(first, KEY, "left")
    known = F.col("_in_history").isNotNull()
    return joined.select(order, KEY, *[_typed(m, F.when(known, F.col(m) + F.col("h_" + m)).otherwise(F.col(m))) for m in MEASURES])
