import base64
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from stagelake.llm import merge_replay
from stagelake.llm.merge_replay import SPLIT_PATTERN, Vocabulary, replay_merges
from stagelake.llm.tokenizing import (
    id_list,
    prepare_hf_encoder,
    split_chunks,
    tokenizer_file,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"ab S1.,!'$ \n\t  \u0085\x1cé́Σ漢",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def library(name: str, match_special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = not match_special
    return tokenizer


def reference_token_ids(
    name: str, text: str | None, match_special: bool = False
) -> list[int]:
    return library(name, match_special).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    st.sampled_from(TOKENIZER_FILES),
)
def test_tokens_do_not_cross_chunk_boundaries(text, name):
    chunks = [chunk.decode() for chunk in split_chunks(pa.array([text]))[0].to_pylist()]
    assert "".join(chunks) == text
    for match_special in (False, True):
        chunked_ids = [
            token
            for chunk in chunks
            for token in reference_token_ids(name, chunk, match_special)
        ]
        assert chunked_ids == reference_token_ids(name, text, match_special)


@pytest.mark.parametrize(
    "name, shared_bytes", [(TOKENIZER_FILES[0], 1 << 20), (TOKENIZER_FILES[1], 200)]
)
def test_token_ids_match_hf_tokenizer_regardless_of_shared_bytes(
    odd_docs, name, shared_bytes
):
    encoder = prepare_hf_encoder(odd_docs, tokenizer_file(name), shared_bytes)
    expected = [
        (doc_id, as_bytes([*reference_token_ids(name, text), 7]))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(encoder.encode(odd_docs, end_id=7)) == to_multiset(expected)


@pytest.mark.parametrize(
    "name, control_id", [(TOKENIZER_FILES[0], 49407), (TOKENIZER_FILES[1], 50256)]
)
@pytest.mark.parametrize("match_special", [False, True])
def test_special_token_is_encoded_as_text_unless_match_special_is_set(
    spark, name, control_id, match_special
):
    text = "models stop at <|endoftext|>, it says"
    docs = make_documents_df(spark, [(1, text)])
    encoder = prepare_hf_encoder(
        docs, tokenizer_file(name), match_special=match_special
    )
    ids = encoder.encode(docs).select(id_list()).first()[0]
    assert (
        ids == reference_token_ids(name, text, match_special)
        and (control_id in ids) == match_special
    )


def test_text_is_not_chunked_when_tokenizer_merges_across_spaces(spark, tmp_path):
    model = models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    Tokenizer(model).save(str(tmp_path / "phrases.json"))
    docs = make_documents_df(spark, [(1, "a a")])
    encoded_df = prepare_hf_encoder(docs, tmp_path / "phrases.json").encode(docs)
    assert encoded_df.select(id_list()).first()[0] == [3]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=16), max_size=8),
)
def test_merge_replay_matches_per_word_bpe_with_out_of_order_ranks(tokens, words):
    entries = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(entries)}
    encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    replayed = replay_merges(pa.array(words, pa.binary()), Vocabulary.from_ranks(ranks))
    assert replayed.to_pylist() == [
        as_bytes(encoding.encode_ordinary(word)) for word in words
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_merge_replay_matches_tiktoken_and_round_trips(odd_docs, name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, as_bytes(encoding.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    ]

    vocabulary = Vocabulary.load(tokenizer_file(name))
    encoded_df = merge_replay.encode_documents(odd_docs, vocabulary)
    assert to_multiset(
        merge_replay.decode_documents(encoded_df, vocabulary)
    ) == to_multiset(expected)
    assert to_multiset(merge_replay.round_trip(odd_docs, vocabulary)) == to_multiset(
        expected
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )

    def decode(ids):
        encoded_df = make_df(spark, [(ids, "old")], "ids binary, decoded string")
        return merge_replay.decode_documents(encoded_df, vocabulary).first().decoded

    assert decode(None) == b""
    assert decode(as_bytes([300, 255])) == b"ab\xff"
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(as_bytes([299]))
