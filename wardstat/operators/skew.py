"""Joins that stay balanced when one key holds a large share of the rows.

Most joins here put raw visit or payment rows against an aggregate keyed
by visit id (one row per key).  Spark's adaptive skew handling cannot split
such a join, because an aggregate sits between the shuffle and the join on
the aggregated side.  So hot keys are isolated explicitly:

1. the big side's rows are counted per hash bucket of the key. Only where a bucket holds more
   than ``share`` of the rows are its keys counted one by one. All keys above the share are found;
   there can be at most ``1 / share`` of them;
2. rows with those keys join a broadcast of the small side restricted to
   them, whose size is bounded by the number of hot keys times the rows per
   key of the small side;
3. all other rows take the ordinary shuffle join.

When no key is hot, the plan is the ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
BUCKETS = 8192


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys of ``df[key]`` that hold more than ``share`` of the non-NULL rows, sorted."""
    known = df.select(key).filter(F.col(key).isNotNull())
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")
    counts = known.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).collect()
    limit = share * sum(r["n"] for r in counts)
    full = [r["bucket"] for r in counts if r["n"] > limit]
    if not full:
        return []
    per_key = known.filter(bucket.isin(full)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return sorted(r[key] for r in per_key.filter(F.col("n") > limit).collect())


def _member(key: str, keys: list) -> Column:
    return F.coalesce(F.col(key).isin(keys), F.lit(False))


def spread_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: str | None = None,
    share: float = HOT_SHARE,
    probe_from: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` joined by broadcast.

    ``probe`` is the column checked for hot values (default: the first join
    column).  When ``big`` is derived from a raw table by an aggregate or a
    join, pass that table as ``probe_from``: a key occurs in ``big`` at most
    as often as there, so the keys that repeat a lot show up in the probe,
    which is one column scan instead of a second computation of ``big``.  ``hot`` gives the hot
    keys where they are known already.  ``how`` may be any join
    that keeps or drops rows of ``big`` by their own key: inner, left,
    left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} cannot be split by keys of the left side")
    probe = probe or on[0]
    if hot is None:
        hot = hot_keys(big if probe_from is None else probe_from, probe, share)
    if not hot:
        return big.join(small, list(on), how)
    is_hot = _member(probe, hot)
    cold = big.filter(~is_hot).join(small.filter(~is_hot), list(on), how)
    warm = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), list(on), how)
    return cold.unionByName(warm)
