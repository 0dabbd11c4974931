"""Ids by the written sentencepiece model against those of the library that the ranks were made for."""

from __future__ import annotations

import os
from functools import lru_cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logsift.llm import byte_bpe
from logsift.llm.tokens import read_ranks
from tests.llm.helpers import TEXTS, no_documents, odd_documents

PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name="byte_bpe_multi_50k"):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@lru_cache
def plain_encoding():
    return tiktoken.Encoding("plain", pat_str=PLAIN_PATTERN, mergeable_ranks=read_ranks(vocabulary()), special_tokens={})


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k", "byte_bpe_50k"])
def codecs(request):
    path = vocabulary(request.param)
    return byte_bpe.load_byte_bpe(path), tiktoken.Encoding("plain", pat_str=PLAIN_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def test_texts_have_the_ids_of_the_other_library(codecs):
    own, plain = codecs
    for text in [t or "" for t in TEXTS] + ["ab" * 50_000, " \n\n  x  ", "it's we'll 'S", "<|endoftext|> <unk>", "\x00\x80\xa0\xff ▁ 日本語 ½²", "a b"]:
        assert own.encode(text).tolist() == plain.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()


def test_characters_that_only_one_library_knows_as_letters_split_alike(codecs):
    own, plain = codecs
    _, strange, _ = byte_bpe.split_patterns()
    text = " ".join(f"a{c}b1{c}{c}" for c in sorted(strange))
    assert own.encode(text).tolist() == plain.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet="ab 's\n1é!", max_size=60))
def test_any_text_has_the_same_ids_and_comes_back(text):
    own, plain = byte_bpe.load_byte_bpe(vocabulary()), plain_encoding()
    assert own.encode(text).tolist() == plain.encode_ordinary(text)
    assert own.decode(own.encode(text)) == text.encode()


def test_every_token_is_reached_by_merges():
    own = byte_bpe.load_byte_bpe(vocabulary())
    assert all(own.model.encode(byte_bpe.as_characters(token)) == [rank] for token, rank in own.ranks.items())


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.serialise_model({b"a": 0, b"b": 2})


def test_documents_round_trip(spark):
    path = vocabulary()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents(spark), path), path).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == [(i, (t or "").encode()) for i, t in enumerate(TEXTS)]
    assert byte_bpe.encode_texts(no_documents(spark), path).count() == 0
    broken = spark.createDataFrame([(1, None), (2, [])], "text int, ids array<int>")
    assert sorted(map(tuple, byte_bpe.decode_ids(broken, path, name="text").collect()), key=str) == [(None, None), ([], b"")]
