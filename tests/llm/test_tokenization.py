"""Automaton encoding beside the tokenizers library, and the round trip back to text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import tokenization


@pytest.fixture(scope="module")
def encoder():
    return tokenization.Encoder(tokenization.compile_automaton(tokenization.default_vocabulary()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenization.default_vocabulary())


# Made-up texts: runs, white space, several scripts, a special token's string.
ODD_TEXTS = ["", " ", "a", "\n\n  x ", "a" * 3000 + " " * 500 + "b", "it's we'LL <|endoftext|> end<|endoftext|>",
             "Größe naïve 東京タワー 🙂🙂 ²Ⅷ 12345", "\x00\x1c\x85 　", "é" * 50]


def test_encodes_as_the_library_does(encoder, library):
    rng = random.Random(5)
    mixed = ["".join(rng.choice("aeinst thé'l \n\t1,.ßж中") for _ in range(rng.randint(1, 60)))
             for _ in range(3000)]
    for text in ODD_TEXTS + mixed:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected
        assert encoder.decode(np.array(expected, dtype="<u4")) == text


def test_documents_round_trip(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(90, None), (None, "no key"), (1, " ")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, tokens string")
    encoded = tokenization.encode_documents(docs)
    decoded = tokenization.decode_documents(encoded)
    assert sorted(map(repr, decoded.collect())) == sorted(
        repr(r) for r in spark.createDataFrame([(i, t or "") for i, t in rows], "doc_id bigint, text string").collect())


def test_digests(spark, tmp_path, library):
    spark.createDataFrame([(7, "Some text."), (8, None)], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in tokenization.token_digests(spark, str(tmp_path)).collect()}
    ids = np.array(library.encode("Some text.").ids, dtype="<u4")
    assert rows[7].n_tokens == len(ids) and rows[7].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert rows[7].decoded_sha256 == hashlib.sha256(b"Some text.").hexdigest()
    assert rows[8].n_tokens == 0 and rows[8].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert tokenization.encode_documents(docs).count() == 0
