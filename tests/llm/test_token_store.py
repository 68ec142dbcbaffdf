from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.queries import WORD_TOKENIZER, vocabulary_path
from tallyhouse.llm.subwords import EncodingCache, SubwordEncoder, with_subword_ids
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.wavelet import WaveletMatrix, serialize
from tests.llm.corpus import make_docs_df, edge_case_corpus, pack_token_ids, results

END_TOKEN = 1
TEXT_FRAGMENTS = [
    *" \n\u00a0.,<=!'1aBsİΣ\u0301\u0338",
    "word",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def encode_docs(docs, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = f"{tmp_path_factory.mktemp('store')}/with space"
    return TokenStore.write(
        make_docs_df(spark, edge_case_corpus(), "ids"),
        store_dir,
        vocabulary_path(WORD_TOKENIZER),
        END_TOKEN,
        2000,
    )


@pytest.fixture(scope="module")
def stored(store):
    return sorted(store.documents().collect(), key=lambda row: row.start)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=80),
    st.sampled_from([8, 24, 64]),
)
def test_access_rank_and_select_match_uncompressed_sequence(tokens, block_bits):
    matrix = WaveletMatrix(
        pa.BufferReader(serialize(np.array(tokens, np.uint32), block_bits))
    )
    assert (
        matrix.tokens().tolist()
        == tokens
        == matrix.access(np.arange(len(tokens))).tolist()
    )
    for token in {*tokens[:5], 3, 70_001}:
        assert matrix.occurrences(token).tolist() == [
            i for i, value in enumerate(tokens) if value == token
        ]
        assert matrix.count(token, len(tokens) // 3) == tokens[
            len(tokens) // 3 :
        ].count(token)


def test_skewed_tokens_compress_below_raw_bit_plane_size():
    tokens = (np.random.default_rng(0).zipf(1.3, 300_000) % 4096).astype(np.uint32)
    content = serialize(tokens)
    assert np.array_equal(WaveletMatrix(pa.BufferReader(content)).tokens(), tokens)
    assert 8 * len(content) < 0.75 * 12 * len(tokens)


@pytest.mark.parametrize(
    "content", [b"", serialize(np.arange(5))[:-1]], ids=["empty", "cut short"]
)
def test_rejects_corrupt_file(content):
    with pytest.raises(ValueError, match="not a wavelet matrix"):
        WaveletMatrix(pa.BufferReader(content))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_ids_match_reference_tokenizer_regardless_of_whitespace_handling(spark, name):
    encoded_df = with_subword_ids(
        make_docs_df(spark, edge_case_corpus()), vocabulary_path(name)
    )
    assert results(encoded_df, "doc_id", "ids") == Counter(
        (n, pack_token_ids(ids)) for n, ids in encode_docs(edge_case_corpus(), name)
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(vocabulary_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    return SubwordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    actual = encoders[0].encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [
        pack_token_ids(encoders[1].encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_full_cache_evicts_entries_and_still_encodes_correctly():
    miss_counts = Counter()

    def encode_uncached(pieces):
        miss_counts.update(pieces.to_pylist())
        return pa.array([piece.upper() for piece in pieces.to_pylist()], pa.binary())

    cache = EncodingCache(encode_uncached, capacity_bytes=100)
    pieces = [b"p%d" % i for i in range(20)]
    for _ in range(2):
        assert cache.encode(pa.array(pieces), np.array([0, 20])).to_pylist() == [
            b"".join(pieces).upper()
        ]
    assert (miss_counts[b"p0"], miss_counts[b"p19"]) == (1, 2)


def test_edge_cases_round_trip_in_doc_id_order(store, stored):
    expected = Counter(
        (doc_id, pack_token_ids([*ids, END_TOKEN]))
        for doc_id, ids in encode_docs(edge_case_corpus())
    )
    assert Counter((row.doc_id, row.ids) for row in stored) == expected
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    shards = store.manifest.collect()
    assert len(shards) > 5 and all(
        shard.n_tokens <= 2000 or shard.n_docs == 1 for shard in shards
    )


def test_store_counts_locates_and_fetches_tokens(spark, store, stored):
    tokens = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    query_tokens = [END_TOKEN, int(tokens[50]), 60_000]
    assert dict(store.count(query_tokens).collect()) == {
        token: (tokens == token).sum() for token in query_tokens
    }
    expected_ends = {
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in stored
    }
    assert set(map(tuple, store.occurrences(END_TOKEN).collect())) == expected_ends
    tokens_df = store.tokens_at(spark.range(-7, len(tokens) + 20, 7).toDF("position"))
    assert dict(tokens_df.collect()) == {
        position: tokens[position] for position in range(0, len(tokens), 7)
    }


def test_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_docs_df(spark, []),
        str(tmp_path),
        vocabulary_path(WORD_TOKENIZER),
        END_TOKEN,
    )
    assert not TokenStore.write(*args).documents().collect()
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)
