from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeEncoder,
    parse_ranks,
    with_bpe_ids,
    with_decoded_bytes,
)
from tallyhouse.llm.merge_replay import MergeTable
from tallyhouse.llm.queries import BYTE_RANKS, vocabulary_path
from tests.llm.corpus import make_docs_df, edge_case_corpus, pack_token_ids, results

TEXT_FRAGMENTS = [*"  \n\t\u00a0\u3000\x1c\x85a'éя語1٣!", "the", "'s"]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders():
    ranks = parse_ranks(Path(vocabulary_path(BYTE_RANKS)).read_bytes())
    return BpeEncoder(ranks), make_tiktoken_encoding(ranks)


def assert_same_ids(encoder, reference_encoder, texts):
    actual = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert actual == [
        pack_token_ids(reference_encoder.encode_ordinary(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_whitespace(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_long_runs_of_overlapping_pairs(encoders):
    fragments = ("a", "ab", " ", "-", "0", "語")
    assert_same_ids(
        *encoders,
        [fragment * repeats for fragment in fragments for repeats in (3, 4, 7, 5001)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_merge_order_matches_tiktoken_when_merges_create_lower_ranked_pairs(seed):
    rng = Random(seed)
    tokens = rng.sample(
        [
            bytes(token)
            for size in (2, 3, 4, 5)
            for token in product(b"ab", repeat=size)
        ],
        35,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([code]) for code in range(256)] + tokens)
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    assert_same_ids(BpeEncoder(ranks), make_tiktoken_encoding(ranks), words)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="no token for the bytes"):
        MergeTable({b"a": 0})


@pytest.mark.parametrize("docs", [edge_case_corpus(), []], ids=["odd rows", "no rows"])
def test_dataframe_encode_decode_round_trip(spark, encoders, docs):
    path = vocabulary_path(BYTE_RANKS)
    decoded_df = with_decoded_bytes(
        with_bpe_ids(make_docs_df(spark, docs, "ids", "decoded"), path), path
    )
    expected = (
        (doc_id, encoders[1].encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    )
    assert results(decoded_df, "doc_id", "n_tokens", "ids", "decoded") == Counter(
        (doc_id, len(ids), pack_token_ids(ids), content)
        for doc_id, ids, content in expected
    )


def test_round_trip_preserves_invalid_utf8(spark):
    path = vocabulary_path(BYTE_RANKS)
    docs_df = spark.sql("SELECT cast(X'61FF20C3' AS string) AS text")
    assert (
        with_decoded_bytes(with_bpe_ids(docs_df, path), path)
        .select("decoded")
        .first()[0]
        == b"a\xff \xc3"
    )


def test_decoding_unknown_token_id_raises(spark):
    ids_df = spark.createDataFrame([(pack_token_ids([5, 10**6]),)], "ids binary")
    with pytest.raises(Exception, match="not in the vocabulary"):
        with_decoded_bytes(ids_df, vocabulary_path(BYTE_RANKS)).collect()
