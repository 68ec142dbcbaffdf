from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import routing
from tallyhouse.llm.substrings import ShardingConfig, remove_repeated_substrings
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import make_docs_df, edge_case_corpus, results

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def brute_force_reference(docs, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window_size]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        repeats = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window_size])] < doc_id
        ]
        removed = {start + offset for start in repeats for offset in range(window_size)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, docs, window_size, sharding):
    deduped_df = remove_repeated_substrings(
        make_docs_df(spark, docs, "n_words", "removed_spans"), window_size, sharding
    )
    rows = results(deduped_df, "doc_id", "n_words", "n_removed", "text").elements()
    actual = Counter(
        (*counts, tuple((text or "").encode().split())) for *counts, text in rows
    )
    assert actual == Counter(brute_force_reference(docs, window_size))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), WORDS), max_size=5), WORDS, st.integers(0, 5)
)
def test_matching_statistics_count_only_earlier_documents(
    passages, words, query_doc_id
):
    earlier = [
        b"".join(passage) for doc_id, passage in passages if doc_id < query_doc_id
    ]
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or any(b"".join(words[end - size : end]) in t for t in earlier)
        )
        for end in range(1, len(words) + 1)
    ]
    assert (
        SuffixAutomaton(passages).matching_statistics(words, query_doc_id) == expected
    )


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(8, 4, 5, broadcast_bytes=0),
        ShardingConfig(8, 4, 5, broadcast_bytes=3000),
    ],
    ids=["all broadcast", "none broadcast", "some broadcast"],
)
def test_edge_cases_match_reference_across_broadcast_thresholds(spark, sharding):
    assert_matches_reference(spark, edge_case_corpus(), 13, sharding)


@pytest.mark.parametrize("parcels", [1000, 4], ids=["one hop", "three hops"])
def test_overlapping_repeats_across_buckets_match_reference(
    spark, monkeypatch, parcels
):
    monkeypatch.setattr(routing, "MOST_PARCELS_PER_SENDER", parcels)
    monkeypatch.setattr(routing, "TEXT_BYTES_PER_BUCKET", 100)
    rng = Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 40))))
        for doc_id in range(80)
    ]
    assert_matches_reference(
        spark, docs, 9, ShardingConfig(5, 6, 50, broadcast_bytes=1000)
    )


def test_removes_all_occurrences_when_source_is_in_another_partition(spark):
    repeated_text = "a b c " + " ".join(map(str, range(20))) + " a b c"
    docs_df = make_docs_df(spark, [(1, "a b c")]).union(
        make_docs_df(spark, [(2, repeated_text)])
    )
    deduped_df = remove_repeated_substrings(docs_df, 3, ShardingConfig(block_windows=4))
    assert results(deduped_df, "doc_id", "removed_spans").keys() == {
        (1, ()),
        (2, ((0, 3), (23, 26))),
    }


def test_preserves_remaining_whitespace_and_merges_spans(spark):
    docs = [(1, "a b c d e f g"), (2, "x,\ty\na b  c d e f\nz\n"), (3, None)]
    deduped_df = remove_repeated_substrings(
        make_docs_df(spark, docs), 3, ShardingConfig(block_windows=2, shard_blocks=1)
    )
    assert results(deduped_df, "doc_id", "text", "removed_spans").keys() == {
        (1, "a b c d e f g", ()),
        (2, "x,\ty\nz\n", ((2, 8),)),
        (3, None, ()),
    }


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "too short")]], ids=["no rows", "no windows"]
)
def test_handles_empty_input_and_short_documents(spark, docs):
    assert_matches_reference(spark, docs, 13, ShardingConfig())
