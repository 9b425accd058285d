"""Benchmark passages in documents, by a prefix-filtered join on rare word sequences.

A window is a run of ``WINDOW`` consecutive words of a benchmark item, or the whole item where it is shorter.
A document contains a window only if it contains every short shingle of it, so looking for the rarest one is
enough. All documents are read once for shingles of any item. Counted over the whole corpus, they are ordered
by rarity: a window with a shingle that no document has is out, and each other window is joined on its rarest
shingle. The join keeps places where the document has room for the window on both sides of the shingle, and
compares the words there with the window's.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. Texts without
words, missing ones included, contain nothing. Items without an id are not reported. Repeated items count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.membership import Membership
from wardstat.llm.words import PUNCTUATION, TextBlock, Words, sequences, text_blocks, words_of
from wardstat.settings import materialize

WINDOW = 10
#: Words of a shingle; a shorter item is a shingle as a whole.
SHINGLE = 5

Batches = Iterator[pa.RecordBatch]
HIT = "struct<place:int,shingle:long,before:int,words:string>"


def _wording(block: TextBlock, words: Words, first: int, last: int) -> str:
    """Words ``first`` to ``last`` (exclusive) of a block, in lower case with single spaces."""
    data = block.data
    parts = [data[s:e].tobytes() for s, e in zip(words.start[first:last], words.end[first:last])]
    return b" ".join(parts).lower().decode("utf-8", "replace")


def _windows(batches: Batches) -> Batches:
    """Every window of the items: its words, length, shingles and their places in it."""
    for batch in batches:
        out: dict[str, list] = {"item": [], "words": [], "length": [], "shingles": []}
        for block in text_blocks(batch["text"]):
            words = words_of(block, PUNCTUATION)
            edges = np.searchsorted(words.row, np.arange(len(block) + 1))
            for row, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
                length = min(WINDOW, end - start)
                if not length:
                    continue
                shingles = sequences(words.value[start:end], min(SHINGLE, length)).view(np.int64)
                for i in range(end - start - length + 1):
                    out["item"].append(batch["item"][block.first_row + row].as_py())
                    out["words"].append(_wording(block, words, start + i, start + i + length))
                    out["length"].append(length)
                    out["shingles"].append(shingles[i : i + length - min(SHINGLE, length) + 1].tolist())
        yield pa.RecordBatch.from_pydict(
            out, pa.schema([("item", batch.schema.field("item").type), ("words", pa.string()), ("length", pa.int32()), ("shingles", pa.list_(pa.int64()))])
        )


def _finder(known: Membership, lengths: list[int]) -> Callable[[Batches], Batches]:
    """Per document: its number of words, and places of shingles that an item may have with the words around."""

    def found(batches: Batches) -> Batches:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = words_of(block, PUNCTUATION)
                edges = np.searchsorted(words.row, np.arange(len(block) + 1))
                hits: list[list[dict]] = [[] for _ in range(len(block))]
                for length in lengths:
                    values = sequences(words.value, length)
                    whole = words.row[: len(values)] == words.row[length - 1 :][: len(values)]
                    for at in np.flatnonzero(whole & known.may_hold(values)):
                        row = words.row[at]
                        first = max(edges[row], at - (WINDOW - length))
                        last = min(edges[row + 1], at + WINDOW)
                        hits[row].append(
                            {"place": int(at - edges[row]), "shingle": int(values[at].view(np.int64)), "before": int(at - first), "words": _wording(block, words, first, last)}
                        )
                ids = batch["doc_id"].slice(block.first_row, len(block))
                kind = pa.list_(pa.struct([("place", pa.int32()), ("shingle", pa.int64()), ("before", pa.int32()), ("words", pa.string())]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(edges)), pa.array(hits, kind)], names=["doc_id", "n_words", "hits"])

    return found


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_words, n_hit (words inside passages) and the items found, sorted."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").alias("item"), "text").where("item is not null")
    windows = materialize(
        items.mapInArrow(_windows, f"item {item_type}, words string, length int, shingles array<long>").distinct(), "benchmark-windows"
    )
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    short = [r.length for r in windows.where(f"length < {SHINGLE}").select("length").distinct().collect()]
    find = _finder(Membership.of(shingles, "shingle"), sorted({SHINGLE, *short}))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, n_words long, hits array<{HIT}>")
    read = materialize(read.select(F.monotonically_increasing_id().alias("row"), "*"), "benchmark-shingles")

    hits = read.where(F.size("hits") > 0).select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
    often = materialize(hits.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    placed = windows.select("item", F.col("words").alias("wanted"), "length", F.size("shingles").alias("parts"), F.posexplode("shingles").alias("offset", "shingle"))
    rarest = placed.join(often, "shingle").groupBy("item", "wanted", "length", "parts").agg(
        F.count("*").alias("present"), F.min(F.struct("n", "offset", "shingle")).alias("rarest")
    )
    # A window is possible only if all of its shingles occur somewhere.
    wanted = materialize(rarest.where("present = parts").select("item", "wanted", "length", "rarest.offset", "rarest.shingle"), "rare-shingles")
    start = F.col("place") - F.col("offset")
    first = F.col("before") - F.col("offset")

    def run(words: Column) -> Column:
        return F.array_join(F.slice(F.split(words, " "), first + 1, F.col("length")), " ")

    met = hits.join(wanted, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")) & (first >= 0))
    met = met.where(run(F.col("words")) == F.col("wanted")).select("row", "item", start.alias("start"), (start + F.col("length")).alias("end"))
    met = materialize(met, "benchmark-passages")

    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    covered = met.select("row", "start", "end").distinct().withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = met.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    result = materialize(covered.join(named, "row"), "contaminated")
    return read.select("row", "doc_id", "n_words").join(result, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark passage."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = find_passages(documents.select(key.alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    found = materialize(found.select(F.col("doc_id.id").alias("found_id"), F.col("doc_id.text").alias("found_text")).distinct(), "contaminated")
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_text"])
    return documents.join(found, same, "left_anti")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the number and a hash of the items found."""
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
