"""Phrases of two or three words that occur together far more often than apart, per language.

Finding the frequent phrases takes two readings of the texts, so that strings are only handled for phrases
that may matter (the partitioning scheme of Savasere, Omiecinski and Navathe):

1. Documents are dealt into shards and each shard's phrases are counted completely, as 64-bit numbers. A phrase
   with the support asked for reaches at least its part of it, support / shards, in one of the shards, so the
   phrases that do so somewhere include all frequent ones.
2. These candidates are counted exactly in all documents, as text.

Each frequent phrase is then cut in two at every place. Its score compares its count with those of the parts;
the cut that explains it best counts. Phrases that mostly occur inside a longer frequent one are left out.

Words are separated by spaces and tabs and have A-Z in lower case. Phrases do not reach across line ends or any of
``.,;:!?``. Missing texts have no words; a missing language counts as ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.groups import whole_groups
from wardstat.llm.membership import Membership
from wardstat.llm.words import TextBlock, Words, scramble, sequences, text_blocks, words_of
from wardstat.settings import materialize

SUPPORT = 10
LONGEST = 3
#: Shards as a power of two, kept in the lowest bits of a phrase's number.
SHARD_BITS = 2
TOP = 2000
#: A phrase is left out if a longer one around it has at least this percentage of its count.
COVERED = 50

#: Bytes that end a run of words, and all bytes between words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
#: Numbers that a task sorts at a time before it hands on their counts, and rows of packed ones in a batch.
SORTED, ROWS = 1 << 21, 1 << 12
#: Least number of buckets as a power of two, and bytes of text for which a bucket is added beyond that.
BUCKET_BITS, BUCKET_BYTES = 15, 1 << 23

Batches = Iterator[pa.RecordBatch]
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))


def _phrases(block: TextBlock, words: Words, language: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: the places of words that begin a phrase, and the phrases' numbers without shard bits."""
    breaks = np.concatenate(([0], np.cumsum(_IS_BREAK[block.data])))
    apart = (breaks[words.start[1:]] > breaks[words.end[:-1]]) | (words.row[1:] != words.row[:-1])
    joined = np.ones(len(words.row), dtype=bool)
    for length in range(1, LONGEST + 1):
        if length > 1:
            joined = joined[:-1] & ~apart[length - 2 :]
        places = np.flatnonzero(joined)
        numbers = sequences(words.value, length)[places]
        yield length, places, scramble(numbers ^ language[words.row[places]]) >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, Words, np.ndarray]]:
    languages = batch["language"].to_numpy().view(np.uint64)
    for block in text_blocks(batch["text"]):
        words = words_of(block, SEPARATORS)
        if len(words.row):
            yield block, words, languages[block.first_row : block.first_row + len(block)]


def _shard_counts(bits: int) -> Callable[[Batches], Batches]:
    """Phrases of each shard with their counts, packed into a row per bucket (the numbers' first ``bits``)."""

    def packed(held: list[np.ndarray]) -> Batches:
        numbers, counts = np.unique(np.concatenate(held), return_counts=True)
        buckets = (numbers >> np.uint64(64 - bits)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
        edges = np.append(first, len(numbers))
        for at in range(0, len(first), ROWS):
            some = slice(at, min(at + ROWS, len(first)) + 1)
            rows = len(edges[some]) - 1
            columns = [pa.array(buckets[first[at : at + rows]])]
            for values in (numbers, counts.astype(np.uint32)):
                offsets = ((edges[some] - edges[at]) * values.itemsize).astype(np.int32)
                data = values[edges[at] : edges[at + rows]]
                columns.append(pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "numbers", "counts"])

    def counts(batches: Batches) -> Batches:
        held: list[np.ndarray] = []
        for batch in batches:
            shards = batch["shard"].to_numpy().astype(np.uint64)
            for block, words, language in _blocks(batch):
                for _, places, numbers in _phrases(block, words, language):
                    held.append(numbers | shards[block.first_row + words.row[places]])
                if sum(map(len, held)) >= SORTED:
                    yield from packed(held)
                    held = []
        if held:
            yield from packed(held)

    return counts


def _frequent(local: int) -> Callable[[Batches], Batches]:
    """Numbers, without shard bits, of phrases that reach ``local`` in a shard; rows come sorted by bucket."""

    def found(batches: Batches) -> Batches:
        for table, _ in whole_groups(batches, "bucket", ROWS):
            numbers, counts = (
                np.frombuffer(b"".join(table[name].to_pylist()), dtype) for name, dtype in (("numbers", np.uint64), ("counts", np.uint32))
            )
            order = np.argsort(numbers)
            numbers = numbers[order]
            first = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1])))
            enough = np.add.reduceat(counts[order].astype(np.int64), first) >= local
            kept = np.unique(numbers[first[enough]] >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64))], names=["number"])

    return found


def _texts(block: TextBlock, words: Words, places: np.ndarray, length: int) -> pa.Array:
    """Phrases of ``length`` words from the given places on, in lower case with single spaces."""
    each = places[:, None] + np.arange(length)
    start, size = words.start[each], words.end[each] - words.start[each]
    size[:, :-1] += 1
    ends = np.cumsum(size)
    data = block.data[np.arange(ends[-1]) + np.repeat(start.ravel() - ends + size.ravel(), size.ravel())]
    ends = ends.reshape(size.shape)
    data[ends[:, :-1].ravel() - 1] = 32
    offsets = np.concatenate(([0], ends[:, -1])).astype(np.int32)
    return pc.ascii_lower(pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(data)))


def _text_counts(known: Membership) -> Callable[[Batches], Batches]:
    """Counts of the phrases that may be frequent, as text; the empty phrase counts all words."""

    def counts(batches: Batches) -> Batches:
        for batch in batches:
            for block, words, language in _blocks(batch):
                rows, found = np.unique(words.row, return_counts=True)
                parts = [(rows, pa.array([""] * len(rows)), np.zeros(len(rows), np.int32), found)]
                for length, places, numbers in _phrases(block, words, language):
                    held = known.may_hold(numbers)
                    _, first, found = np.unique(numbers[held], return_index=True, return_counts=True)
                    if len(first):
                        places = places[held][first]
                        parts.append((words.row[places], _texts(block, words, places, length), np.full(len(first), length, np.int32), found))
                for rows, phrases, lengths, found in parts:
                    names = batch["lang"].take(pa.array(rows + block.first_row))
                    yield pa.RecordBatch.from_arrays([names, phrases, pa.array(lengths), pa.array(found)], names=["lang", "phrase", "words", "count"])

    return counts


def count_phrases(documents: DataFrame, support: int = SUPPORT, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact counts of all phrases with the given support: lang, phrase, words, count.

    The empty phrase of zero words has the number of all words of a language.
    """
    named = F.coalesce(F.col(lang), F.lit("und"))
    read = documents.where(F.col(text).isNotNull()).select(
        F.col(text).alias("text"),
        named.alias("lang"),
        F.xxhash64(named).alias("language"),
        F.pmod(F.xxhash64(text), F.lit(1 << SHARD_BITS)).alias("shard"),
    )
    local = -(-support >> SHARD_BITS)
    size = read.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(BUCKET_BITS, (size // BUCKET_BYTES).bit_length())
    packed = read.select("text", "language", "shard").mapInArrow(_shard_counts(bits), "bucket long, numbers binary, counts binary")
    frequent = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_frequent(local), "number long")
    candidates = materialize(frequent, "phrase-candidates")
    known = Membership.of(candidates, "number")
    counted = read.select("text", "lang", "language").mapInArrow(_text_counts(known), "lang string, phrase string, words int, count long")
    total = counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return materialize(total.where((F.col("count") >= support) | (F.col("words") == 0)), "phrase-counts")


def _score(whole: str, first: str, rest: str) -> Column:
    """How much more often the parts stand together than apart, in millionths; exact beyond 64 bits."""
    a, one, other = (F.col(c).cast("decimal(15,0)") for c in (whole, first, rest))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, one * other)


def collocations(documents: DataFrame, support: int = SUPPORT, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the cut with the lowest score, ``n`` the
    number of all words of the language. Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = count_phrases(documents, support, text, lang)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    parts = counts.where("words between 1 and 2")

    longer = phrases.where("words = 3").select(
        "lang", "a", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase")
    )
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = phrases.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {COVERED} * a"))

    cuts = (
        alone.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
        .withColumn("score", _score("a", "l", "r"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select(
        F.col("lang").alias(lang), F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
