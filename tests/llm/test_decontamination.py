import re
from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.decontamination import (
    PositionalIndex,
    find_contamination,
    without_contaminated,
)
from tests.llm.corpus import make_docs_df, edge_case_corpus, results


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def contains_subsequence(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def shortest_matches(words, positions, phrase, slop):
    for start in positions.get(phrase[0], ()):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            span = words[start:end]
            if (
                contains_subsequence(span, phrase)
                and not contains_subsequence(span[1:], phrase)
                and not contains_subsequence(span[:-1], phrase)
            ):
                yield range(start, end)


def brute_force_reference(docs, items, window_size, slop):
    windows = {
        (item_id, tuple(words[start : start + window_size]))
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for start in range(max(len(words) - window_size + 1, min(len(words), 1)))
    }
    for doc_id, text in docs:
        words, positions = split_words(text), {}
        for pos, word in enumerate(words):
            positions.setdefault(word, []).append(pos)
        matches = [
            (item, span)
            for item, phrase in windows
            for span in shortest_matches(words, positions, phrase, slop)
        ]
        item_ids = tuple(sorted({item for item, _ in matches} - {None}))
        yield doc_id, len(words), len(
            {pos for _, span in matches for pos in span}
        ), item_ids, bool(matches)


def assert_matches_reference(spark, docs, items, window_size=10, slop=0):
    docs_df = make_docs_df(spark, docs, "n_hit", "item_id")
    benchmark_df = make_docs_df(spark, items, key="item_id")
    contamination_df = find_contamination(docs_df, benchmark_df, window_size, slop)
    actual = results(
        contamination_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == Counter(brute_force_reference(docs, items, window_size, slop))


def test_edge_case_docs_and_items_match_brute_force(spark):
    docs = edge_case_corpus()
    texts = dict(docs)
    items = [
        (i, ", ".join(docs[i][1].split()[3:18]).replace("k", "K")) for i in range(12)
    ]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "ONE"),
        (24, "again " * 30),
        (25, texts[1005][-90:]),
        items[0],
    ]
    items += [
        (26, "É İ"),
        (27, "é i"),
        (28, "nul inside"),
        (23, "second of two"),
        (None, "a row without an id"),
    ]
    assert_matches_reference(spark, docs, items)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_exact_and_sloppy_phrase_matches_with_repeated_words(spark, slop):
    rng = Random(slop)
    docs = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 25)))) for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("aabcde", k=rng.randint(3, 7)))) for n in range(8)
    ]
    assert_matches_reference(spark, docs, items, 5, slop)


@pytest.mark.parametrize("block_bytes", [10, 1000])
def test_stored_index_returns_same_spans_for_any_block_size(
    spark, tmp_path, block_bytes
):
    docs_df = make_docs_df(
        spark, [(1, "x a b c d y a b"), (2, "c a, new b c"), (3, "q r")]
    ).coalesce(1)
    PositionalIndex.write(docs_df.sortWithinPartitions("doc_id"), f"{tmp_path}/index")
    benchmark_df = spark.createDataFrame(
        [("first", "A b c d"), ("second", "q r"), ("third", "b a q")],
        ["item_id", "text"],
    )
    matches_df = PositionalIndex(spark, f"{tmp_path}/index").search(
        benchmark_df, window=3, slop=1, block_bytes=block_bytes
    )
    assert sorted(
        matches_df.select("doc.id", "item_id", "start", "end", "exact").collect()
    ) == [
        (1, "first", 1, 5, True),
        (2, "first", 1, 5, False),
        (3, "second", 0, 2, True),
    ]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
    ids=["no documents", "no items", "no words"],
)
def test_empty_inputs_have_no_matches(spark, docs, items):
    assert_matches_reference(spark, docs, items)


def test_decontamination_preserves_clean_rows(spark):
    clean_docs = [
        (1, "two one"),
        (1, "two one"),
        (2, "one"),
        (None, "three"),
        (3, None),
        (4, ""),
    ]
    contaminated_docs = [
        (2, "One, two!"),
        (None, "say one two"),
        (5, "one two"),
        (5, "one two"),
    ]
    benchmark_df = spark.createDataFrame(
        [(None, "one two"), ("b", None)], "item_id string, text string"
    )
    docs_df = make_docs_df(
        spark, clean_docs + contaminated_docs, "doc", "_key", "contaminated"
    )
    clean_df = without_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(
        map(tuple, clean_df.select("doc_id", "text").collect()), key=str
    ) == sorted(clean_docs, key=str)
