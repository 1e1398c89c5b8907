"""Byte-pair encoding against the public encoder, and exact round trips."""

from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kipimo.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.isfile(RANKS), reason="no vocabulary in TOKENIZER_DIR")

ODD_TEXTS = ["", " ", "  two  spaces ", "\n \n x", "a" * 3000, "it's we'll I'D", "tab\there", "naïve 日本 🙂", None,
             "\x85\x1c a", " lead", "trail ", "12345 ½²"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS, "rb") as f:
        return bpe.Vocabulary(f.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\tabthe'ls.1é"), st.characters(codec="utf-8"))), max_size=5))
def test_same_tokens_as_public_encoder(vocabulary, reference, texts):
    ids, at = vocabulary.encode(texts) if texts else ([], [0])
    for i, text in enumerate(texts):
        assert list(ids[at[i]:at[i + 1]]) == reference.encode_ordinary(text)


def test_round_trip_in_spark(spark, reference):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "id int, text string, Token_Ids string")
    encoded = bpe.encode(docs, RANKS)
    assert encoded.columns == ["id", "text", "token_ids"]
    for row in bpe.decode(encoded, RANKS).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_both_ways_in_one_pass(spark, reference):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, "a" * 3000])]
    found = bpe.encode_and_decode(spark.createDataFrame(rows, "id int, text string"), RANKS)
    assert found.columns == ["id", "token_ids", "decoded"]
    for row in found.collect():
        text = rows[row.id][1] or ""
        assert (row.token_ids, bytes(row.decoded).decode()) == (reference.encode_ordinary(text), text)


def test_remembered_chunks_are_bounded(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 1000)
    for i in range(30):
        text = f"word{i} other{i} third{i}"
        assert list(vocabulary.encode([text])[0]) == reference.encode_ordinary(text)
        assert len(vocabulary.known) <= 10


def test_empty_table(spark):
    none = spark.createDataFrame([], "id int, text string")
    assert bpe.decode(bpe.encode(none, RANKS), RANKS).count() == 0
