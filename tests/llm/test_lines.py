from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.lines import remove_repeated_lines, winnow
from tests.llm.corpus import make_docs_df, edge_case_corpus, results


def brute_force_reference(docs, window_size, dedup_single_lines):
    seen, deduped_by_doc = set(), {}
    for doc_id, text in sorted({doc for doc in docs if doc[0] is not None and doc[1]}):
        lines, removed = text.encode().split(b"\n"), set()
        non_blank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            line_numbers, run = zip(*non_blank_lines[start : start + window_size])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        for line_no, line in non_blank_lines:
            if dedup_single_lines and line in seen:
                removed.add(line_no)
            seen.add(line)
        deduped_text = b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        deduped_by_doc[doc_id, text] = len(removed), deduped_text.decode()
    for doc_id, text in docs:
        yield doc_id, text.count("\n") + 1 if text else 0, *deduped_by_doc.get(
            (doc_id, text), (0, text)
        )


def assert_matches_reference(spark, docs, window_size):
    for dedup_single_lines in (False, True):
        deduped_df = remove_repeated_lines(
            make_docs_df(spark, docs, "n_lines", "removed_runs"),
            window_size,
            dedup_single_lines,
        )
        expected = Counter(brute_force_reference(docs, window_size, dedup_single_lines))
        assert (
            results(deduped_df, "doc_id", "n_lines", "n_removed_lines", "text")
            == expected
        )


def test_winnowing_selects_from_every_window_and_never_across_documents():
    hashes = np.random.default_rng(0).integers(0, 1000, 3003)
    counts = np.array([3, 3000])
    selected = winnow(hashes, counts, 4)
    assert selected[0] >= 3 and np.diff([2, *selected, 3003]).max() <= 4
    assert len(selected) < 0.45 * len(hashes)


def test_edge_cases_match_brute_force(spark):
    assert_matches_reference(spark, edge_case_corpus(), 3)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_detects_duplicate_run_when_fingerprint_first_occurs_elsewhere(spark, size):
    rng = Random(size)
    lines = ["a", "b", "c", " a\r", ""]
    assert_matches_reference(
        spark,
        [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 16)))) for n in range(80)],
        size,
    )


def test_removes_blank_lines_only_inside_duplicate_runs(spark):
    deduped_df = remove_repeated_lines(
        make_docs_df(spark, [(1, "a\nb\nc\nd"), (2, "x\n\na\r\n\nb\nc\nd\n\ny")])
    )
    assert results(deduped_df, "text", "removed_runs").keys() == {
        ("a\nb\nc\nd", ()),
        ("x\n\n\ny", ((2, 7),)),
    }


@pytest.mark.parametrize(
    "repeat",
    ["Ka lo.", "Ka lo.\nMi su.", " ".join(f"ne{n}" for n in range(60))],
    ids=["one-line footer", "two-line footer", "one-line passage"],
)
def test_keeps_only_first_occurrence_of_duplicate_shorter_than_window(spark, repeat):
    """Uses synthetic texts."""
    docs = [
        (1, f"a\n{repeat}"),
        (2, f"b\nc\n{repeat}\nd"),
        (3, f"e\n{repeat}"),
        (4, repeat),
    ]
    deduped_df = remove_repeated_lines(make_docs_df(spark, docs))
    assert sorted(results(deduped_df, "doc_id", "text").elements()) == [
        docs[0],
        (2, "b\nc\nd"),
        (3, "e"),
        (4, ""),
    ]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 3)
