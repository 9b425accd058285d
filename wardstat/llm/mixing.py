"""Mixing sources to target weights, with a limit on how often any source repeats.

The size of the mix is shared among the sources by weight. A source whose share passes its limit (so many
times its own size) is clamped there, and the excess goes to the others in proportion to their weights, until
no share is above its limit: like water that fills vessels of different heights. A source's share over its
size is how often each of its documents is taken: whole repetitions for all, and one more for a seeded choice
of them that makes up the fraction.

The choice works on counts of documents of equal size, from long to short. Each count is rounded so that the
words still missing are made up by the next shorter ones. So a source's total comes within about the size of
a short document of its target, whatever its longest documents are.

A missing source is a source of its own, after all others. A document without words is taken as often as
others but adds nothing. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.ordering import row_numbers
from wardstat.settings import materialize

#: Documents of one source and size that one task orders, on average at most.
PART_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Runs of characters other than white space (space, tab to carriage return); 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_to_limits(sources: DataFrame, total: float) -> DataFrame:
    """``sources`` (source, weight, limit) with ``target``: ``total`` shared by weight, at most the limit."""
    level = 0.0
    while True:  # the level rises as clamped sources leave their excess to the others
        at_limit = F.col("limit") <= F.col("weight") * level
        sums = sources.agg(
            F.sum(F.when(at_limit, F.col("limit")).otherwise(0)).alias("clamped"), F.sum(F.when(~at_limit, F.col("weight"))).alias("open")
        ).first()
        if not sums["open"]:
            return sources.withColumn("target", F.col("limit").cast("double"))
        new = (total - sums["clamped"]) / float(sums["open"])
        if new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("limit"), F.col("weight") * level).cast("double"))
        level = new


def _choose(counts: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get the extra repetition; ``counts`` holds one source's sizes."""
    counts = counts.sort_values("size", ascending=False, ignore_index=True)
    extra, missing = [], 0.0
    for size, n, part in zip(counts["size"], counts["n"], counts["fraction"]):
        missing += part * n * size
        m = min(n, max(0, round(missing / size))) if size else round(part * n)
        missing -= m * size
        extra.append(m)
    return counts.assign(extra=extra)[["source", "size", "extra", "n"]]


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """(row, size, source_size, target, taken): how often each row is taken into the mix.

    ``row`` holds the document's columns as a struct. Sources in code point order get ``weights``, repeating.
    The mix has ``share`` times the words of all documents.
    """
    known = F.col(source).isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("source")
    named = documents.select(F.struct("*").alias("row"), *known, word_count(F.col(text)).alias("size"))
    named = named.withColumn("source", F.struct("missing", "source")).drop("missing")
    keyed = [c for c in documents.columns if "map<" not in documents.schema[c].dataType.simpleString()]
    named = named.withColumn("draw", F.xxhash64(F.lit(seed), *[F.col("row")[c] for c in keyed]))

    counts = materialize(named.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    sources = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    ranked = row_numbers(sources, [F.col("source")], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("limit")), "sources")
    total = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    often = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = materialize(fill_to_limits(ranked, total).withColumn("often", often), "targets")

    whole = F.floor("often").cast("long")
    shares = counts.join(targets.select("source", (F.col("often") - whole).alias("fraction")), "source")
    chosen = shares.groupBy("source").applyInPandas(
        _choose, "source struct<missing:boolean,source:string>, size long, extra long, n long"
    )
    chosen = materialize(chosen, "extra-repeats")

    # The extra repetitions of one size are dealt over parts, so that equal sizes need not meet in one task.
    parts = max(64, documents.count() // PART_ROWS)
    named = named.withColumn("part", F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), F.lit(parts)))
    cells = named.groupBy("source", "size", "part").agg(F.count("*").alias("cell"))
    up_to = F.sum("cell").over(Window.partitionBy("source", "size").orderBy("part"))
    dealt = cells.withColumn("end", up_to).join(chosen, ["source", "size"])
    quota = F.floor(F.col("end") * F.col("extra") / F.col("n")) - F.floor((F.col("end") - F.col("cell")) * F.col("extra") / F.col("n"))
    dealt = materialize(dealt.select("source", "size", "part", quota.alias("quota")), "repeat-quotas")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64(F.lit(seed + 2), "draw"), "draw"))
    placed = named.withColumn("place", place).join(dealt, ["source", "size", "part"]).join(targets, "source")
    repeats = F.floor("often").cast("long") + (F.col("place") <= F.col("quota")).cast("long")
    return placed.select("row", "size", "source_size", "target", repeats.alias("repeats"))


def mixed_rows(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as it is taken."""
    taken = mix(documents, **options)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select("row.*")


def mix_report(documents: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and the words of it that the mix takes."""
    light = documents.select("doc_id", "source", "text")
    taken = (F.col("repeats") * F.col("size")).alias("taken")
    return mix(light).select("row.doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", taken)
