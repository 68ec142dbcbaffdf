import pytest

from tallyhouse.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    count_failures,
)
from tests.compare import assert_same_rows
from tests.marketplace import frame

SAMPLE_ROWS = [("a", 0), ("a", 0), ("A", -1), ("", None), (None, 1), (None, 1)]

# (check, expected violations in SAMPLE_ROWS, expected failure count)
CHECK_CASES = [
    (NotNull("code"), [(None, 1), (None, 1)], 2),
    (AcceptedRange("size", 0), [("A", -1)], 1),
    (AcceptedValues("code", ["A"]), [("a", 2), ("", 1)], 2),
    (AcceptedValues("size", [0, 1]), [(-1, 1)], 1),
    (Unique("code"), [("a", 2)], 1),
    (UniqueCombination(["code", "size"]), [("a", 0, 2), (None, 1, 2)], 2),
    (Relationship("code", "parents", "name"), [("a", 2), ("", 1)], 3),
]


@pytest.fixture
def tables(spark):
    parents_df = frame(spark, [("A",), ("A",), (None,)], "name string")
    return {
        "rows": frame(spark, SAMPLE_ROWS, "code string, size int"),
        "parents": parents_df,
    }


@pytest.mark.parametrize(("check", "violations"), [case[:2] for case in CHECK_CASES])
def test_check_returns_expected_violations(tables, check, violations):
    assert_same_rows(check.violations(tables["rows"], tables).collect(), violations)


def test_counts_failures_independently_for_each_check(tables):
    checks = [check for check, _, _ in CHECK_CASES]
    expected = [
        (check.column, check.name, failures) for check, _, failures in CHECK_CASES
    ]
    assert_same_rows(count_failures(tables["rows"], checks, tables).collect(), expected)
    zero_failures = [(check.column, check.name, 0) for check in checks]
    assert_same_rows(
        count_failures(tables["rows"].limit(0), checks, tables).collect(), zero_failures
    )
