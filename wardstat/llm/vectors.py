"""Near-duplicate embeddings, found through the order of their nearest reference points.

A bounded sample of the vectors serves as reference points (pivots). Close vectors have nearly the same
pivots nearest to them, so each vector is listed under pairs of its nearest pivots, and vectors that meet
in a list share at least two of them. Their cosine is then computed in double precision. Equal vectors are
compared as one. A list longer than ``BLOCK`` is compared block against block in separate tasks, so no
list is cut short and none lands in one task.

Rows whose vector is null, zero or holds null or non-finite components link with nothing, as do vectors of
different lengths and rows without an id. Rows with equal ids count as one vector's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.components import components
from wardstat.llm.groups import whole_groups
from wardstat.settings import materialize

THRESHOLD = 0.9
#: Nearest pivots that describe a vector; two shared ones make a candidate.
NEAREST = 8
#: The sample of pivots grows with the square root of the number of vectors, between these bounds.
PIVOTS = (128, 8192)
#: Vectors of a list that one task compares with each other at most.
BLOCK = 4096

Batches = Iterator[pa.RecordBatch]


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # by the largest component first: squares cannot overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _describer(pivots: dict[int, np.ndarray]) -> Callable[[Batches], Batches]:
    """Adds the numbers of each vector's nearest pivots of its own length, sorted."""

    def described(batches: Batches) -> Batches:
        for batch in batches:
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                sizes = part["vector"].value_lengths().to_numpy()
                for size in np.unique(sizes):
                    rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                    scores = _units(rows["vector"]) @ pivots[size].T if size in pivots else np.zeros((len(rows), 1))
                    near = np.argsort(-scores, axis=1, kind="stable")[:, :NEAREST]
                    near = pa.array(list(np.sort(near, axis=1).astype(np.int64)), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*rows.columns, near], names=[*rows.schema.names, "near"])

    return described


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row linked, directly or not, to each of ``n`` rows."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _comparer(threshold: float) -> Callable[[Batches], Batches]:
    """Links inside each cell: per vector, the copies it links to and one vector of its connected part."""

    def linked(batches: Batches) -> Batches:
        for table, edges in whole_groups(batches, "cell"):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            lists, block, across = (table[c].to_numpy() for c in ("list", "block", "across"))
            near = np.asarray(table["near"].combine_chunks().flatten()).reshape(len(ids), -1)
            base = near.max() + 1
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start < 2:
                    continue
                x = _units(table["vector"].slice(start, end - start))
                pairs = []
                for i in range(0, len(x), 1024):
                    a, b = np.nonzero(x[i : i + 1024] @ x.T >= threshold)
                    a += i
                    for k in range(0, len(a), 1 << 18):
                        p, q = a[k : k + (1 << 18)], b[k : k + (1 << 18)]
                        keep = (p < q) & ((block[start + p] != block[start + q]) | ~across[start + p])
                        p, q = p[keep], q[keep]
                        # A pair meets in every list it shares; it counts in the one of its smallest shared pivots.
                        m, n = near[start + p], near[start + q]
                        shared = np.where((m[:, :, None] == n[:, None, :]).any(axis=2), m, base)
                        shared.sort(axis=1)
                        keep = shared[:, 0] * F_LIST + shared[:, 1] == lists[start + p]
                        pairs.append((p[keep], q[keep]))
                a, b = (np.concatenate(side) for side in zip(*pairs))
                if not len(a):
                    continue
                n = len(x)
                weight = copies[start:end].astype(np.float64)
                links = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
                rows = np.flatnonzero(links)
                own = ids[start:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[rows]), pa.array(links[rows].astype(np.int64)), pa.array(own[_labels(n, a, b)[rows]])],
                    names=["id", "links", "other"],
                )

    return linked


#: A list's number is that of its first pivot times this, plus that of its second.
F_LIST = 1 << 20


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def link_vectors(
    embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """Per row of ``embeddings``: id, n_links, component_id (smallest id reachable) and kept."""
    rows = embeddings.select(F.col(id).alias("id"), F.when(_usable(F.col(vector)), F.col(vector)).alias("vector"))
    rows = rows.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector")))
    distinct = materialize(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    sizes = {r.n: r.rows for r in distinct.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).collect()}
    pivots = {}
    for size, count in sizes.items():
        most = min(PIVOTS[1], max(PIVOTS[0], math.isqrt(count)))
        sample = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("vector"), "id").limit(most)
        pivots[size] = _units(pa.array([r.vector for r in sample.select("vector").collect()]))
    schema = distinct.schema.simpleString()[len("struct<") : -1] + ",near:array<bigint>"
    described = materialize(distinct.mapInArrow(_describer(pivots), schema.replace(":", " ")), "pivot-orders")

    pairs = F.flatten(
        F.transform("near", lambda p, i: F.transform(F.slice("near", i + 2, NEAREST), lambda q: p * F_LIST + q))
    )
    size = F.size("vector")
    posted = described.select("id", size.alias("size"), F.explode(pairs).alias("list"))
    lists = materialize(posted.groupBy("size", "list").agg(F.count("*").alias("n")).where("n > 1"), "pivot-lists")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (
        posted.join(lists, ["size", "list"])
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("across", F.col("block") != F.col("with"))
        .withColumn("cell", F.xxhash64("size", "list", F.least("block", "with"), F.greatest("block", "with")))
        .select("id", "list", "block", "across", "cell")
    )
    # Both rows of a cell across two blocks are marked so; in a cell of one block none is.
    met = cells.join(described.select("id", "vector", "copies", "near"), "id")
    found = (
        met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_comparer(threshold), "id long, links long, other long")
    )
    found = materialize(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "other").withColumnRenamed("node", "id")
    known = materialize(
        distinct.join(counts, "id", "left").join(groups, "id", "left").select("vector", "id", "copies", "links", "component"),
        "vector-groups",
    ).withColumnRenamed("id", "least")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "least", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "least", "id")).alias("kept"),
    )
