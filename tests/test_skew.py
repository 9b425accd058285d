"""Hot-key joins give the same rows as plain joins."""

import pytest
from pyspark.sql import functions as F

from wardstat.operators.skew import hot_keys, spread_join


@pytest.fixture(scope="module")
def skewed(spark):
    # A third of the rows share one key, as a repeated or empty id would.
    big = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    ).unionByName(spark.createDataFrame([(None, -1)], "k string, v long"))
    small = spark.range(0, 6000, 2).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"), F.col("id").alias("w"))
    small = small.unionByName(spark.createDataFrame([("hot", 7)], "k string, w long"))
    return big, small


def test_hot_key_is_found(skewed):
    big, _ = skewed
    assert hot_keys(big, "k") == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_spread_join_equals_plain_join(skewed, how):
    big, small = skewed
    got = sorted(map(tuple, spread_join(big, small, ["k"], how).collect()), key=str)
    expected = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=str)
    assert got == expected


def test_every_key_above_the_share_is_found(spark):
    rows = spark.range(60_000).select((F.col("id") % 150).alias("k")).union(spark.range(1000, 31_000).select(F.col("id").alias("k")))
    assert hot_keys(rows, "k") == list(range(150))
