"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct runs of five words. Two documents are linked if their sets' intersection
is at least three quarters of their union. The signature of a set is sorted in ``TREES`` orders, each starting
at another value. Documents whose first ``DEPTH`` values agree in an order form a region of that tree. Inside
it, a document's candidates are the neighbours with the longest common prefix and the region's first document;
regions with very many documents are cut at a greater depth, so none fills a task. Candidates are confirmed on
the full sets, and documents with equal sets are handled as one.

Neighbours are not all pairs of a region with more than ``COMPARED`` documents. The documents of such regions
are therefore also joined on their rarest shingles: with all sets in one order, linked sets share at least one
of the first quarter of their shingles. That join is exact and only looks for links between different groups.
Where many documents share such a shingle, those near a common core are compared by their differences from it,
so the work does not grow with the square of their number.

Pairs whose ends already hang together are not confirmed again, so the work follows the number of documents,
not of pairs. Missing texts and texts without words have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.components import components
from wardstat.llm.membership import Membership
from wardstat.llm.words import WHITE_SPACE, TextBlock, scramble, sequences, text_blocks, words_of
from wardstat.settings import materialize

SHINGLE = 5
#: Link where 100 * intersection >= PERCENT * union.
PERCENT = 75
TREES = 20
DEPTH = 3
VALUES = TREES * DEPTH
#: Documents of a region beyond which it is cut one or more values deeper.
REGION = 10_000
#: Documents of a region up to which all of its pairs are candidates.
COMPARED = 3
#: Documents that share a shingle, beyond which those near a common core are not paired by it.
LISTED = 30
#: Documents, about, that a core is taken from.
SAMPLED = 64
#: Counters that tell how frequent a shingle is, as a power of two. Shared counters only make an order less apt.
COUNTERS = 20
#: Agreement of two signatures under which a pair is not confirmed: over four standard errors below a link.
AGREEMENT = 0.5

_FACTORS = scramble(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)

Batches = Iterator[pa.RecordBatch]


def _sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, and the edges between the texts."""
    words = words_of(block, WHITE_SPACE)
    counts = words.counts()
    values = sequences(words.value, SHINGLE)
    rows = words.row[: len(values)]
    whole = rows == words.row[SHINGLE - 1 :][: len(values)]
    rows, values = rows[whole], values[whole]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    single = [sequences(words.value[ends[i] - counts[i] : ends[i]], counts[i]) for i in short]
    rows = np.concatenate([rows, short])
    values = np.concatenate([values, *single])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[new], values[new]
    return values, np.searchsorted(rows, np.arange(len(block) + 1))


def _sign(batches: Batches) -> Batches:
    """Each document's set size, two checksums of the set, and its signature."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            values, edges = _sets(block)
            filled = np.flatnonzero(np.diff(edges))
            signature = np.zeros((len(block), VALUES), dtype=np.uint32)
            sums = np.zeros((2, len(block)), dtype=np.uint64)
            if len(filled):
                for i, factor in enumerate(_FACTORS):
                    signature[filled, i] = np.minimum.reduceat((values * factor) >> np.uint64(32), edges[filled])
                sums[0, filled] = np.add.reduceat(values, edges[filled])
                sums[1, filled] = np.add.reduceat(scramble(values), edges[filled])
            signatures = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * VALUES), len(block), [None, pa.py_buffer(signature.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(block.first_row, len(block)),
                    pa.array(np.diff(edges)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    signatures.cast(pa.binary()),
                ],
                names=["doc_id", "n_shingles", "sum", "mix", "signature"],
            )


def _read_sets(wanted: Membership) -> Callable[[Batches], Batches]:
    """Full sets of the documents whose ``mark`` may be in ``wanted``."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch["mark"].to_numpy().view(np.uint64))))
            for block in text_blocks(batch["text"]) if batch.num_rows else ():
                values, edges = _sets(block)
                sums = [np.add.reduce(values[a:b]) if b > a else np.uint64(0) for a, b in zip(edges[:-1], edges[1:])]
                sets = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.view(np.int64)))
                ids = batch["doc_id"].slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.array(sums, np.uint64).view(np.int64)), sets], names=["id", "sum", "set"])

    return read


def _count_shingles(batches: Batches) -> Batches:
    """How often the shingles of each counter occur in a partition's sets."""
    counts = np.zeros(1 << COUNTERS, dtype=np.int64)
    for batch in batches:
        values = batch["set"].flatten().to_numpy().view(np.uint64)
        np.add.at(counts, values >> np.uint64(64 - COUNTERS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def _rarest(counts: np.ndarray) -> Callable[[Batches], Batches]:
    """The shingles of each set of which a linked set must share one, without those that no other set has.

    ``after`` is the number of the set's shingles that follow in the common order.
    """

    def read(batches: Batches) -> Batches:
        for batch in batches:
            edges = batch["set"].offsets.to_numpy()
            values = batch["set"].values.to_numpy().view(np.uint64)
            chosen, after = [], []
            for start, end in zip(edges[:-1], edges[1:]):
                own = values[start:end]
                often = counts[own >> np.uint64(64 - COUNTERS)]
                first = np.lexsort((own, often))[: len(own) - (PERCENT * len(own) + 99) // 100 + 1]
                shared = np.flatnonzero(often[first] > 1)
                chosen.append(own[first[shared]])
                after.append(len(own) - 1 - shared)
            rows = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
            shingles = np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)
            sizes = np.diff(edges).astype(np.int64)[rows]
            after = np.concatenate([np.zeros(0, np.int64), *after])
            columns = [batch["id"].take(pa.array(rows)), pa.array(sizes), pa.array(shingles), pa.array(after)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "shingle", "after"])

    return read


def _cores(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """For each hub, the shingles that more than half of a sample of its documents have.

    Any set would do as a core: it decides only how much work is left, not which links are found.
    """
    own = placed.where("component = hub")
    own = own.join(own.groupBy("hub").agg(F.count("*").alias("n")), "hub").where(f"pmod(xxhash64(id), n) < {SAMPLED}").select("hub", "id")
    most = own.groupBy("hub").agg((F.count("*") / 2).alias("half"))
    counts = own.join(sets, "id").select("hub", F.explode("set").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("n"))
    return counts.join(most, "hub").where("n > half").groupBy("hub").agg(F.collect_list("shingle").alias("core"))


def _around_cores(placed: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links among documents near the same core, without comparing all of them.

    ``placed`` has each document with its component and its hubs. A document differs from a core of r shingles
    by m missing and x further ones, which cost 100 m + 75 x. Two documents that share none of these differences
    are linked exactly if their costs add up to at most 25 r; each shared one lowers the sum by 175. So the
    cheapest document is linked with all that the sum allows. Any other link has an end that is too far from the
    cheapest, and needs a number of shared differences that follows from the costs. Where an end needs k of its n,
    both ends have one of their n - k + 1 rarest in common.

    Returns the documents near a core (hub, id), certain links (a, b), and pairs (a, b) to confirm.
    """
    apart = placed.join(sets, "id").join(_cores(placed, sets), "hub")
    apart = apart.select(
        "hub", "id", "component", (F.lit(100 - PERCENT) * F.size("core")).alias("room"),
        F.array_except("core", "set").alias("missing"), F.array_except("set", "core").alias("further"),
    )
    apart = apart.withColumn("cost", 100 * F.size("missing") + PERCENT * F.size("further")).where("cost <= 2 * room")
    apart = materialize(apart.select("hub", "id", "component", "room", "cost", F.concat("missing", "further").alias("differences")), "differences")

    cheapest = apart.groupBy("hub").agg(F.min(F.struct("cost", "id", "component")).alias("best"))
    near = apart.join(cheapest, "hub").withColumn("far", F.col("cost") + F.col("best.cost") > F.col("room"))
    certain = near.where("not far and component <> best.component")
    certain = certain.select(F.least("id", "best.id").alias("a"), F.greatest("id", "best.id").alias("b"))

    least_far = near.where("far").groupBy("hub").agg(F.min("cost").alias("least_far"))
    gain = 100 + PERCENT
    ends = near.join(least_far, "hub").select(
        "hub", "id", "component", "far", F.size("differences").alias("n"), F.explode("differences").alias("difference"),
        F.ceil((F.col("cost") + F.col("best.cost") - F.col("room")) / gain).alias("shared_if_far"),
        F.ceil((F.col("cost") + F.col("least_far") - F.col("room")) / gain).alias("shared_with_far"),
    )
    often = ends.groupBy("hub", "difference").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("hub", "id")
    ends = ends.join(often, ["hub", "difference"])
    ends = ends.withColumn("place", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("often", "difference")))
    ends = materialize(ends.where("place <= n + 1 - least(shared_with_far, if(far, shared_if_far, shared_with_far))"), "rare-differences")
    one = ends.where("far and place <= n + 1 - shared_if_far").select("hub", "difference", F.col("id").alias("far_id"), F.col("component").alias("far_component"))
    two = ends.where("place <= n + 1 - shared_with_far").select("hub", "difference", "id", "component")
    pairs = one.join(two, ["hub", "difference"]).where("component <> far_component")
    return apart.select("hub", "id"), certain, pairs.select(F.least("id", "far_id").alias("a"), F.greatest("id", "far_id").alias("b")).distinct()


def _between_groups(sets: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between documents of ``sets`` in different groups: certain ones, and pairs (a, b) to confirm.

    Pairs come from a join on the documents' rarest shingles. Where many documents share one, those near the
    core of its largest group are linked by :func:`_around_cores` instead.
    """
    found = sets.select("set").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTERS, dtype=np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    id_type = sets.schema["id"].dataType.simpleString()
    rare = sets.select("id", "set").mapInArrow(_rarest(counts), f"id {id_type}, size long, shingle long, after long")
    rare = rare.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    rare = materialize(rare, "rare-shingles")
    # Pairs inside a shingle's largest group are never built: one end is always outside it.
    shared = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    shared = shared.agg(
        F.max_by("component", F.struct("n", "component")).alias("hub"), F.count("*").alias("groups"), (F.sum("n") > LISTED).alias("long")
    )
    rare = materialize(rare.join(shared.where("groups > 1").drop("groups"), "shingle"), "shared-shingles")
    near, certain, pairs = _around_cores(rare.where("long").select("hub", "id", "component").distinct(), sets)

    rare = rare.join(near.withColumn("long", F.lit(True)).withColumn("near", F.lit(True)), ["hub", "id", "long"], "left")
    rare = rare.select("shingle", "id", "size", "component", "after", F.col("near").isNotNull().alias("near"), (F.col("component") != F.col("hub")).alias("outside"))
    rare = materialize(rare, "shared-shingles")
    other = rare.select("shingle", *(F.col(c).alias(f"{c}_2") for c in rare.columns[1:]))
    plain = rare.where("outside and not near").join(other, "shingle").where("not outside_2 or near_2 or id < id_2")
    plain = plain.union(rare.where("outside and near").join(other.where("not outside_2 and not near_2"), "shingle"))
    similar_size = 100 * F.least("size", "size_2") >= PERCENT * F.greatest("size", "size_2")
    plain = plain.where((F.col("component") != F.col("component_2")) & similar_size)
    plain = plain.groupBy(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).agg(
        F.count("*").alias("both"),
        F.least(F.min("after"), F.min("after_2")).alias("after"),
        F.first(F.col("size") + F.col("size_2")).alias("sizes"),
    )
    # What two sets share is at most their shared shingles up to the last one found, and all that follow it.
    plain = plain.where((100 + PERCENT) * (F.col("both") + F.col("after")) >= PERCENT * F.col("sizes")).select("a", "b")
    return certain, pairs.union(plain).distinct()


def _places(classes: DataFrame) -> DataFrame:
    """Each class's region in every tree, and its further values in the tree's order."""
    trees = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.struct(
            F.xxhash64(t, F.substring("signature", t * 4 * DEPTH + 1, F.lit(4 * DEPTH))).alias("region"),
            F.substring(F.concat("signature", "signature"), (t + 1) * 4 * DEPTH + 1, F.lit(48)).alias("rest"),
        ),
    )
    return classes.select("id", F.explode(trees).alias("tree")).select("id", "tree.*")


def _candidates(placed: DataFrame, regions: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that are neighbours in a tree, or share a region with its first document."""
    members = placed.join(regions, "region")
    # Near copies agree in about four of five values, so each further value leaves about that share together.
    deeper = F.least(F.lit(12), F.ceil(F.log(F.greatest(F.col("n") / REGION, F.lit(1.0))) / F.log(F.lit(1.25)))).cast("int")
    cell = F.xxhash64("region", F.substring("rest", F.lit(1), 4 * deeper))
    order = Window.partitionBy("cell").orderBy("rest", "id")
    members = members.select("id", "first", "rest", cell.alias("cell"))
    others = F.array("first", F.lead("id").over(order), F.lead("id", 2).over(order))
    near = members.withColumn("others", others).select("id", F.explode("others").alias("other"))
    pairs = near.where("other is not null and id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _agreement(a: Column, b: Column) -> Column:
    """Share of equal values of two signatures."""

    def value(signature: Column, i: Column) -> Column:
        return F.substring(signature, i * 4 + 1, F.lit(4))

    same = F.filter(F.sequence(F.lit(0), F.lit(VALUES - 1)), lambda i: value(a, i) == value(b, i))
    return F.size(same) / VALUES


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one, two = (sets.select(F.col("id").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    linked = 100 * both >= PERCENT * (F.size("set_a") + F.size("set_b") - both)
    return pairs.join(one, "a").join(two, "b").where(linked).select("a", "b")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to, the document itself included. A document without
    an id links with nothing.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = documents.select("doc_id", "text").mapInArrow(
        _sign, f"doc_id {id_type}, n_shingles long, sum long, mix long, signature binary"
    )
    signed = materialize(signed, "signatures")
    key = ["n_shingles", "sum", "mix"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(usable.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "equal-sets")

    one, two = (classes.select(F.col("id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    placed = _places(classes)
    regions = placed.groupBy("region").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    regions = materialize(regions, "regions")
    crowded = placed.join(regions.where(F.col("n") > COMPARED), "region").select("id").distinct()
    crowded = materialize(crowded, "crowded")
    pairs = _candidates(placed, regions).join(one, "a").join(two, "b").select("a", "b", _agreement(F.col("signature_a"), F.col("signature_b")).alias("agreement"))
    pairs = materialize(pairs.where(F.col("agreement") >= AGREEMENT), "candidates")

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowded).distinct()
    wanted = Membership.of(ids.select(F.xxhash64("id").alias("mark")), "mark")
    sets = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).where("doc_id is not null")
    sets = sets.mapInArrow(_read_sets(wanted), f"id {id_type}, sum long, set array<long>")
    sets = materialize(sets.join(classes.select("id", "sum").join(ids, "id"), ["id", "sum"]).dropDuplicates(["id"]), "sets")

    # First each document's likeliest link, then only pairs between groups that these have not joined.
    best = F.max_by(F.struct("a", "b"), F.struct("agreement", -F.col("a")))
    likely = pairs.groupBy("b").agg(best.alias("pair")).select("pair.*")
    links = materialize(_confirm(likely, sets), "links")
    groups = components(links)
    of_a, of_b = (groups.select(F.col("node").alias(c), F.col("component").alias(f"in_{c}")) for c in "ab")
    apart = pairs.join(of_a, "a", "left").join(of_b, "b", "left").where("coalesce(in_a, a) <> coalesce(in_b, b)")
    apart = apart.join(likely, ["a", "b"], "left_anti").select("a", "b")
    more = materialize(_confirm(materialize(apart, "apart"), sets), "links")
    links = links.union(more)
    groups = components(links) if not more.isEmpty() else groups
    certain, rest = _between_groups(sets.join(crowded, "id"), groups)
    rest = rest.join(pairs, ["a", "b"], "left_anti")
    more = materialize(_confirm(materialize(rest, "apart"), sets).union(certain), "links")
    groups = components(links.union(more)) if not more.isEmpty() else groups

    known = classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = materialize(known.select(*key, F.coalesce("component", "id").alias("component_id")), "groups")
    result = signed.drop("signature").join(known, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id."""
    dropped = materialize(group_near_duplicates(documents).where("not kept").select("doc_id").distinct(), "duplicates")
    left = documents.join(dropped, "doc_id", "left_anti")
    # Rows that repeat an id and its text: the first stays.
    again = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0)))
    row = left.select(F.struct("*").alias("row"), F.when(F.col("doc_id").isNotNull(), again).alias("again"))
    return row.where("again is null or again = 1").select("row.*")
