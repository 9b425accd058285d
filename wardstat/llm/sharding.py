"""A uniform random shuffle of rows into shards of exact sizes, in DataFrame operations only.

Rows are dealt into many buckets by a hash. How many of a bucket's rows go to each shard is drawn from the
distribution that a shuffle of all rows at once would give it (multivariate hypergeometric): the
buckets are split in halves, level by level, and each half's share of every shard is drawn. Then rows are permuted inside their bucket, sent to their shard by those counts, and permuted again
inside the shard. Shard sizes differ by one row at most, and no step needs all rows in one place.

Every draw is a hash of the seed and the row, so a repeated run, or a task repeated after a lost executor,
gives the same shards. Rows that are equal in all key columns are interchangeable. An empty table gives an
empty result; null keys are dealt out like any others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.settings import materialize

#: Rows that a bucket holds on average at most, between the least and the greatest number of buckets.
BUCKET_ROWS = 200_000
BUCKETS = (1 << 10, 1 << 16)
#: Standard deviations around the mean that a draw covers; the rest has a probability under 1e-20.
REACH = 10

def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hypergeometric(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``good`` among ``total`` items are in a random ``drawn`` of them, by inversion.

    Each probability follows from the one before it, relative to that of the least value.
    """

    def ranged(v: Column) -> Column:
        share = v["good"] / F.greatest(v["total"], F.lit(1))
        mean = v["drawn"] * share
        spread = F.sqrt(mean * F.greatest(1 - share, F.lit(0.0))) * REACH + REACH
        least = F.greatest(F.lit(0), v["drawn"] + v["good"] - v["total"], F.floor(mean - spread)).cast("long")
        most = F.least(v["good"], v["drawn"], F.ceil(mean + spread)).cast("long")
        return F.struct(v.alias("v"), least.alias("least"), F.greatest(least, most).alias("most"))

    def ratio(v: Column, x: Column) -> Column:
        """The probability of x + 1 over that of x."""
        return (v["good"] - x) * (v["drawn"] - x).cast("double") / ((x + 1) * (v["total"] - v["good"] - v["drawn"] + x + 1))

    def inverted(r: Column) -> Column:
        v, values = r["v"], F.sequence(r["least"], r["most"])
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(
            values,
            start,
            lambda s, x: F.struct((s["weight"] * ratio(v, x)).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
            lambda s: s["sum"] * v["uniform"],
        )
        first = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), r["least"].alias("value"))

        def step(goal: Column) -> Callable[[Column, Column], Column]:
            return lambda s, x: F.struct(
                (s["weight"] * ratio(v, x)).alias("weight"),
                (s["sum"] + s["weight"]).alias("sum"),
                F.when(s["sum"] <= goal, x).otherwise(s["value"]).alias("value"),
            )

        return _let(whole, lambda goal: F.aggregate(values, first, step(goal), lambda s: s["value"]))

    inputs = F.struct(good.alias("good"), total.alias("total"), drawn.alias("drawn"), uniform.alias("uniform"))
    return _let(inputs, lambda v: _let(ranged(v), inverted))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def _communication_matrix(sizes: DataFrame, levels: int, rows: int, shards: int, seed: int) -> DataFrame:
    """(bucket, counts): how many rows of each bucket go to each shard. ``sizes`` has (bucket, n) for all buckets."""
    full = F.array(*[F.lit(rows // shards + (s < rows % shards)).cast("long") for s in range(shards)])
    by_bucket = F.transform(F.sort_array(F.collect_list(F.struct("bucket", "n"))), lambda b: b["n"])
    matrix = sizes.agg(by_bucket.alias("sizes")).select(F.lit(0).cast("long").alias("node"), "sizes", full.alias("counts"))
    for level in range(levels):
        half = 1 << (levels - level - 1)
        start = F.struct(
            _total(F.slice("sizes", 1, half)).alias("drawn"), _total(F.col("counts")).alias("total"), F.array().cast("array<bigint>").alias("taken")
        )

        def draw(state: Column, shard: Column) -> Column:
            good = F.element_at("counts", shard)
            chance = _uniform(F.lit(seed), F.lit(level), F.col("node"), shard)
            return _let(
                _hypergeometric(good, state["total"], state["drawn"], chance),
                lambda x: F.struct(
                    (state["drawn"] - x).alias("drawn"),
                    (state["total"] - good).alias("total"),
                    F.concat(state["taken"], F.array(x)).alias("taken"),
                ),
            )

        taken = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, draw, lambda s: s["taken"])
        matrix = matrix.withColumn("taken", taken)
        left = F.struct((F.col("node") * 2).alias("node"), F.slice("sizes", 1, half).alias("sizes"), F.col("taken").alias("counts"))
        rest = F.zip_with("counts", "taken", lambda a, b: a - b)
        right = F.struct((F.col("node") * 2 + 1).alias("node"), F.slice("sizes", half + 1, half).alias("sizes"), rest.alias("counts"))
        matrix = matrix.select(F.explode(F.array(left, right)).alias("half")).select("half.*")
        if level == 7:
            matrix = matrix.repartition("node")
    return matrix.select(F.col("node").alias("bucket"), "counts")


def shuffle_into_shards(
    table: DataFrame, shards: int = 16, key: Sequence[str] | None = None, seed: int = 0
) -> DataFrame:
    """``table`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard, in random order).

    ``key`` names the columns whose hash deals out the rows, by default all that can be hashed. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    key = list(key or [f.name for f in table.schema if "map<" not in f.dataType.simpleString()])
    kept = [c for c in table.columns if c not in ("shard", "slot")]
    rows = table.select(F.struct(*kept).alias("row"), F.xxhash64(F.lit(seed), *key).alias("draw"))
    count = table.count()
    levels = max(BUCKETS[0], min(BUCKETS[1], count // BUCKET_ROWS + 1)).bit_length() - 1
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(1 << levels)))
    empty = table.sparkSession.range(1 << levels).select(F.col("id").alias("bucket"), F.lit(0).cast("long").alias("n"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).union(empty).groupBy("bucket").agg(F.sum("n").alias("n"))
    matrix = materialize(_communication_matrix(sizes, levels, count, shards, seed), "shard-counts")

    # Permute inside the bucket; its first rows go to the first shard, and so on.
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64(F.lit(seed + 1), "draw"), "draw"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.aggregate(F.slice("counts", F.lit(1), s), F.lit(0).cast("long"), lambda a, b: a + b))
    sent = rows.withColumn("place", place).join(matrix.select("bucket", ends.alias("ends")), "bucket")
    sent = sent.withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("place"))))

    # Permute inside the shard: parts by a second hash, positions inside a part, and the parts' sizes before it.
    part = F.pmod(F.xxhash64(F.lit(seed + 2), "draw", "place"), F.lit(max(16, (1 << levels) // shards)))
    sent = sent.select("row", "draw", "place", "shard", part.alias("part"))
    parts = sent.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    parts = materialize(parts.select("shard", "part", before.alias("before")), "shard-parts")
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.xxhash64(F.lit(seed + 3), "draw", "place"), "draw", "place"))
    placed = sent.withColumn("inside", inside).join(parts, ["shard", "part"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("inside") - 1).cast("long").alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's size in bytes, checksum, shard and slot; shards hold equally many documents."""
    text = F.coalesce("text", F.lit(""))
    light = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(light, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
