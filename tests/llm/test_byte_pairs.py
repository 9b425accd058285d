"""Tokens and decoded texts against the tokenizers library; all texts are made up for the tests."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstat.llm import byte_pairs
from wardstat.llm.byte_pairs import decode_tokens, encode_texts, token_report

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCRAPS = [
    *["a", "aa", "b", "ab", "the", "ing", "e", "s", "'s", "'", "t", "1", "é", "ß", "İ", "Σ", "σ", "́", "日", "ŉ", "K", "."],
    *["<|endoftext|>", "<|", "!", "!!", "\x1c", "\x85", "\xa0", " ", "\n", " ", "👍", "\x00", "</w>", "in", "er", ","],
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(SCRAPS, k=rng.randint(0, 16))) for _ in range(5000)]
    return [*made, None, "", "same", "same", "a" * 200_000, "".join(rng.choices("aeinrst", k=100_000)), "long words " * 50_000]


def test_tokens_match_the_library(spark, texts):
    library = Tokenizer.from_file(PATH)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in token_report(rows.withColumn("tokens", F.lit("x")).repartition(8), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        written = (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids),
            *(hashlib.sha256(w.encode()).hexdigest() for w in written),
        ), repr(text)[:80]


def test_a_word_is_encoded_once_among_more_words_than_are_kept(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT", 10)
    with open(PATH, encoding="utf-8") as file:
        encoder = byte_pairs.TextEncoder(file.read())
    encode, encoded = encoder.table.encode, []
    monkeypatch.setattr(encoder.table, "encode", lambda piece: encoded.append(piece) or encode(piece))
    text = " ".join(a + b for a in "abcdefghij" for b in "klmnopqrst")
    tokens = byte_pairs._encoded(encoder, pa.array([text, None, text, text])).to_pylist()
    assert tokens == [Tokenizer.from_file(PATH).encode(t, add_special_tokens=False).ids for t in (text, "", text, text)]
    assert len(encoded) == 100


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(1, "Hello world", "x")], "doc_id long, text string, tokens string")
    encoded = encode_texts(rows, PATH)
    assert encoded.columns == rows.columns
    assert decode_tokens(encoded, PATH).first().decoded == "hello</w> world</w>"
    missing = spark.createDataFrame([(None,), ([],), ([49407, -1, 10**6],)], "tokens array<int>")
    assert [r.decoded for r in decode_tokens(missing, PATH).collect()] == ["", "", "<|endoftext|>"]
    assert encode_texts(rows.limit(0), PATH).count() == 0


def test_vocabularies_that_keep_white_space_are_refused(spark):
    rows = spark.createDataFrame([("a b",)], "text string")
    with pytest.raises(Exception, match="white space"):
        encode_texts(rows, os.path.join(os.path.dirname(PATH), "byte_bpe_50k.json")).collect()
