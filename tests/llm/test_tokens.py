"""Test token counts and IDs against the reference `tokenizers` and `tiktoken` libraries."""

import base64
import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    sort_rows,
    assign_random_ids,
    read_table_rows,
)
from tiecast.llm import queries
from tiecast.llm.byte_bpe import RankedVocabulary, decode, encode
from tiecast.llm.merge_rules import SPLIT_PATTERN, resolve_tokenizer_path
from tiecast.llm.token_counts import MergeList, count_tokens

FRAGMENTS = [
    *"ab '1.\n\t\x1c\x85\xa0é中😀",
    "'ll",
    "  ",
    "the",
    "aaaa",
    "<|endoftext|>",
    "====",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@cache
def merge_list():
    return MergeList.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


@cache
def vocabulary():
    return RankedVocabulary.from_file(
        resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    )


@cache
def library_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


@cache
def library_encoding():
    with open(resolve_tokenizer_path(queries.ENCODING_VOCABULARY), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_reference_tokens(text):
    return len(library_tokenizer().encode(text or "", add_special_tokens=False).ids)


def get_reference_token_ids(text):
    return library_encoding().encode_ordinary(text or "")


def make_corpus():
    generator = TextGenerator(8)
    texts = [
        generator.prose(1_000),
        " " * 3_000 + "x",
        "a" * 20_001,
        "x<|endoftext|> y<|endoftext|>",
    ]
    texts += [generator.words(n).replace(" ", "") for n in (3, 9, 20, 40, 80, 3_000)]
    id_text_pairs = assign_random_ids([*texts, "=" * 512, "=" * 513, *EDGE_CASE_TEXTS])
    return [*id_text_pairs, id_text_pairs[3], (None, "no id")]


def counted(spark):
    return count_tokens(create_documents_df(spark, make_corpus()), merge_list())


def encoded_and_decoded(spark):
    encoded_df = encode(create_documents_df(spark, make_corpus()), vocabulary())
    return encoded_df.withColumn("decoded", decode("token_ids", vocabulary()))


def counted_none(spark):
    return count_tokens(create_documents_df(spark, []), merge_list())


def encoded_none(spark):
    return encode(create_documents_df(spark, []), vocabulary()).select(
        decode("token_ids", vocabulary())
    )


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_text_matches_reference_and_round_trips(texts):
    assert merge_list().count(texts).tolist() == [
        count_reference_tokens(text) for text in texts
    ]
    ids = vocabulary().encode(texts)
    assert ids.to_pylist() == [get_reference_token_ids(text) for text in texts]
    assert vocabulary().decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "aaaa", "in", "ter", "nation", "al", "é", "中"]),
        min_size=20,
    ),
    st.integers(1, 24),
)
def test_chunked_pre_token_merge_matches_reference_for_any_chunk_size(
    parts, chunk_size
):
    text = "".join(parts)
    ids = vocabulary().merge_in_pieces(
        np.frombuffer(text.encode(), np.uint8), chunk_size
    )
    assert ids.tolist() == get_reference_token_ids(text)


def test_pre_tokenization_matches_reference_on_all_unicode_planes_with_letters():
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    # A character that is not a letter, number or whitespace forms one pre-token with the next apostrophe.
    texts = [
        "'s".join(characters[start : start + 256])
        for start in range(0, len(characters), 256)
    ]
    counts = merge_list().count(texts)
    id_lists = vocabulary().encode(texts).to_pylist()
    mismatches = [
        hex(ord(text[0]))
        for text, count, ids in zip(texts, counts, id_lists)
        if count != count_reference_tokens(text) or ids != get_reference_token_ids(text)
    ]
    assert mismatches == []


@parametrize_computation(counted)
def test_token_counts_on_edge_case_rows(result):
    expected = [
        (i, len((text or "").encode()), count_reference_tokens(text))
        for i, text in make_corpus()
    ]
    assert rows(result) == sort_rows(expected)


@parametrize_computation(encoded_and_decoded)
def test_round_trip_on_edge_case_rows(result):
    assert rows(result) == sort_rows(
        (i, get_reference_token_ids(t), (t or "").encode()) for i, t in make_corpus()
    )


@parametrize_analyses(counted_none, encoded_none, on=[None])
def test_empty_table(result):
    assert result.num_rows == 0


def test_decoding_nulls_and_unknown_ids():
    list_type = pa.list_(pa.int32())
    assert vocabulary().decode(pa.array([None, []], list_type)).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(IndexError):
        vocabulary().decode(pa.array([[10**6]], list_type))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        MergeList.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


@parametrize_analyses(queries.token_counts, on=["small"])
def test_token_counts_on_sample_data(result, data_dir):
    assert rows(result) == [
        (i, len(text.encode()), (count := count_reference_tokens(text)), count > 512)
        for i, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]


@parametrize_analyses(queries.token_round_trip, on=["small"])
def test_round_trip_on_sample_data(result, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(get_reference_token_ids(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert rows(result) == expected
