"""Byte-pair encoding of texts in linear time, and decoding by an offset table.

The usual encoder merges the pair of lowest rank again and again. This one reads a piece of text once: an
Aho-Corasick automaton finds every token in it, and from the left the longest token is taken that may follow
the one before. Two tokens may stand side by side exactly if no merge of lower rank would have joined them
across their border, which the table of merges tells from the two tokens alone. Where no token may follow, the
last one is taken back and the place is never tried again. A sequence whose neighbours all agree is the one
that merging gives.

It works with vocabulary files of the tokenizers library that hold a BPE model and drop white space. That
library's own normaliser and splitter cut a text into pieces. Missing texts count as empty and have no tokens.
Strings of special tokens in a text become those tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstat.llm.words import WHITE_SPACE, TextBlock, text_blocks

#: Stands for the end of a word inside the automaton; no byte is written with it.
END = "\n"
#: Bytes other than white space in every definition; other kinds are left to the vocabulary's own rules.
_WRITTEN = np.ones(256, dtype=bool)
_WRITTEN[list(WHITE_SPACE)] = False
#: Letters that most words of Latin script are written in, and marks that often follow a word.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x180)) if c.isalpha() and c not in "ªºİŉ")
MARKS = ".,;:!?"
#: Longest stretch, and number of stretches, whose tokens a process keeps.
KEPT_LENGTH, KEPT = 40, 100_000
#: Pairs of tokens that a process remembers to agree or not.
KNOWN = 250_000
#: Bytes of texts encoded at a time.
ENCODED_BYTES = 1 << 23
#: Tokens spelled at a time.
SPELLED = 1 << 20


class MergeTable:
    """Which tokens exist, and which may stand side by side."""

    def __init__(self, model: dict) -> None:
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("the vocabulary must be a BPE model without prefixes and byte fallback")
        self.ends_words = bool(suffix)
        vocabulary: dict[str, int] = model["vocab"]
        size = 1 + max(vocabulary.values())
        self.rank = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self.parts[token] or rank < max(self.rank[pair[0]], self.rank[pair[1]]):
                raise ValueError(f"token {left + right!r} has several merges or comes before its parts")
            self.rank[token], self.parts[token], self.merges[pair] = rank, pair, rank
        self.found = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            parts = self.parts[token]
            if parts is None or self._apart(*parts, 3 * self.rank[token] + 1):
                written = text[: -len(suffix)] + END if suffix and text.endswith(suffix) and text != suffix else text
                self.found.add_word(written, token)
        self.found.make_automaton()
        #: Letters of each token, and the longest other token that it begins with.
        self.length, self.shorter, self.most = [0] * size, [None] * size, max(map(len, self.found))
        for written, token in self.found.items():
            self.length[token] = len(written)
            starts = (self.found.get(written[:n], None) for n in range(len(written) - 1, 0, -1))
            self.shorter[token] = next((t for t in starts if t is not None), None)
        self._known: dict[tuple[int, int], bool] = {}

    def _apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether merging, up to the moment ``until``, leaves the border between two tokens as it is.

        Going back in time, the younger token falls into its parts, and the parts at the border are the
        neighbours of that time. Equal merges happen from left to right: a merge of rank r has the moment
        3r in the left token, 3r + 1 across the border and 3r + 2 in the right token.
        """
        while True:
            merge = self.merges.get((left, right))
            if merge is not None and (until is None or 3 * merge + 1 < until):
                return False
            ages = 3 * self.rank[left], 3 * self.rank[right] + 2
            if self.parts[left] is None and self.parts[right] is None:
                return True
            if self.parts[right] is None or (self.parts[left] is not None and ages[0] > ages[1]):
                until, left = ages[0], self.parts[left][1]
            else:
                until, right = ages[1], self.parts[right][0]

    def agree(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``."""
        known = self._known.get((left, right))
        if known is None:
            if len(self._known) >= KNOWN:
                self._known.clear()
            known = self._known[left, right] = self._apart(left, right)
        return known

    def encode(self, piece: str) -> list[int]:
        """Tokens of one piece, written in the vocabulary's letters."""
        text = piece + END if self.ends_words else piece
        length, shorter, known, agree = self.length, self.shorter, self._known, self.agree
        tokens: list[int] = []
        at, before, dead = 0, None, set()
        while at < len(text):
            # The longest token at each place, as far as neighbours agree.
            token = None
            for _, token in self.found.iter_long(text, at):
                if at + length[token] in dead or not (before is None or known.get((before, token)) or agree(before, token)):
                    break
                tokens.append(token)
                at += length[token]
                before, token = token, None
            if at == len(text):
                break
            # Then a shorter one, for which earlier tokens may have to be taken back.
            while True:
                while token is not None and (at + length[token] in dead or not (before is None or agree(before, token))):
                    token = shorter[token]
                if token is not None:
                    break
                if not tokens:
                    raise ValueError(f"no tokens for {piece[:50]!r}")
                dead.add(at)
                last = tokens.pop()
                at -= length[last]
                before, token = tokens[-1] if tokens else None, shorter[last]
            tokens.append(token)
            at += length[token]
            before = token
        return tokens


class TextEncoder:
    """Tokens of whole texts; the content of a vocabulary file is ``vocabulary``."""

    def __init__(self, vocabulary: str) -> None:
        rules = json.loads(vocabulary)
        self.table = MergeTable(rules["model"])
        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        if [piece for piece, _ in self.splitter.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary must drop white space between words")
        self._learn_plain_words()
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.marked = {mark: self._marked(mark) for mark in MARKS}
        self.kept: dict[str, list[int]] = {}

    def _learn_plain_words(self) -> None:
        """Find out once whether words of Latin letters stay whole, alone and before a mark.

        Where they do, such words need only their letters translated, not the library's splitter.
        """
        self.letters = {ord(c): "".join(self._pieces(c)) for c in LETTERS}
        whole = self._pieces(LETTERS) == [LETTERS.translate(self.letters)]
        apart = whole and all(self._pieces("a" + mark) == [*self._pieces("a"), *self._pieces(mark)] for mark in MARKS)
        self.plain = re.compile(f"([{LETTERS}]+)([{MARKS if apart else ''}]?)" if apart else f"([{LETTERS}]+)()" if whole else "(?!)")

    def _pieces(self, text: str) -> list[str]:
        plain = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(plain)]

    def _stretch(self, written: str) -> list[int]:
        word = self.plain.fullmatch(written)
        if not word:
            tokens = self._marked(written)
        elif word[2]:
            tokens = (self.kept.get(word[1]) or self._stretch(word[1])) + self.marked[word[2]]
        else:
            tokens = self.table.encode(written.translate(self.letters))
        if len(written) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT:
                self.kept.clear()
            self.kept[written] = tokens
        return tokens

    def _marked(self, written: str) -> list[int]:
        tokens: list[int] = []
        for part in self.marks.split(written) if self.marks else [written]:
            if part in self.special:
                tokens.append(self.special[part])
            elif part:
                for piece in self._pieces(part):
                    tokens += self.table.encode(piece)
        return tokens

    def _stretches(self, block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
        """What is written between white space, and the number of stretches up to the end of each text."""
        written = _WRITTEN[block.data]
        begins = written.copy()
        begins[1:] &= ~written[:-1]
        texts = block.edges[:-1][np.diff(block.edges) > 0]
        begins[texts] = written[texts]
        letters = block.data[written]
        offsets = np.append(np.flatnonzero(begins[written]), len(letters))
        stretches = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
        return stretches.dictionary_encode(), np.searchsorted(np.flatnonzero(begins), block.edges[1:])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a block's texts in a row, and the number of each text's tokens.

        Each different stretch of a block is encoded once.
        """
        stretches, last = self._stretches(block)
        kept = self.kept
        # An empty list is a stretch without tokens and is looked up again.
        found = [kept.get(w) or self._stretch(w) for w in stretches.dictionary.to_pylist()]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        tokens = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=lengths.sum())
        which = stretches.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths[which])))
        return tokens[_places((np.cumsum(lengths) - lengths)[which], lengths[which])], np.diff(ends[last], prepend=0)


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)


class Spelling:
    """Every token's text in one run of bytes, with the offset at which each begins."""

    def __init__(self, vocabulary: str) -> None:
        rules = json.loads(vocabulary)
        if rules.get("decoder") is not None:
            raise ValueError("the vocabulary must join tokens by spaces, without a decoder of its own")
        words = {**{i: t for t, i in rules["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in rules["added_tokens"]}}
        texts = [(words[i] + " ").encode() if i in words else b"" for i in range(1 + max(words))]
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def decode(self, tokens: np.ndarray) -> str:
        """The tokens' texts with one space between them; numbers without a token are left out."""
        tokens = tokens[(tokens >= 0) & (tokens < len(self.offsets) - 1)]
        parts = []
        for first in range(0, len(tokens), SPELLED):
            some = tokens[first : first + SPELLED]
            start, lengths = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            parts.append(self.data[_places(start, lengths)].tobytes())
        return b"".join(parts)[:-1].decode()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


@lru_cache(maxsize=2)
def _spelling(vocabulary: str) -> Spelling:
    return Spelling(vocabulary)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(encoder: TextEncoder, texts: pa.Array) -> pa.ListArray:
    blocks = [encoder.encode(block) for block in text_blocks(texts, ENCODED_BYTES)]
    tokens = np.concatenate([np.zeros(0, np.int32), *(tokens for tokens, _ in blocks)])
    ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in blocks)])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, tokens)


def _decoded(spelling: Spelling, tokens: pa.ListArray) -> pa.Array:
    none = np.zeros(0, np.int32)
    return pa.array([spelling.decode(row.values.to_numpy() if row.is_valid else none) for row in tokens], pa.string())


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``documents`` with each whole text's tokens in column ``into`` (replaced if present).

    ``vocabulary`` is the path of the file, read once where the job is started and sent to the executors.
    """
    content = documents.sparkSession.sparkContext.broadcast(_read(vocabulary))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content.value)
        yield from (_encoded(encoder, texts) for texts in batches)

    return documents.withColumn(into, encoded(F.col(text)))


def decode_tokens(documents: DataFrame, vocabulary: str, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``documents`` with the text that each row's tokens spell in column ``into``; missing tokens give an empty text."""
    content = documents.sparkSession.sparkContext.broadcast(_read(vocabulary))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = _spelling(content.value)
        yield from (_decoded(spelling, tokens) for tokens in batches)

    return documents.withColumn(into, decoded(F.col(tokens)))


def encode_and_decode(documents: DataFrame, vocabulary: str, text: str = "text", into: str = "encoded") -> DataFrame:
    """``documents`` with each text's tokens and the text they spell, as a struct, in one pass through Python."""
    content = documents.sparkSession.sparkContext.broadcast(_read(vocabulary))

    @F.arrow_udf("struct<tokens:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, spelling = _encoder(content.value), _spelling(content.value)
        for texts in batches:
            tokens = _encoded(encoder, texts)
            yield pa.StructArray.from_arrays([tokens, _decoded(spelling, tokens)], names=["tokens", "decoded"])

    return documents.withColumn(into, both(F.col(text)))


def token_report(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its number of tokens, and hashes of their numbers and of the text that they spell."""
    return encode_and_decode(documents.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("encoded.tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoded.tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded"), 256).alias("decoded_sha256"),
    )
