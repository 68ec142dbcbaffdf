from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.history import (
    HistoryTable,
    join_as_of,
    rebuild_history,
    snapshot,
)
from tests.compare import assert_same_rows
from tests.helpers import collect_as_dict, data_files, settings
from tests.marketplace import frame

FIRST = datetime(2018, 1, 1)
SECOND = datetime(2018, 2, 1)
THIRD = datetime(2018, 3, 1)


@pytest.fixture
def take(spark, tmp_path):
    """Provide a function that snapshots ``(person, source_id, city)`` rows and returns the SCD Type 2 city history."""

    def take_snapshot(as_of, *rows):
        table = HistoryTable(spark, str(tmp_path / "history"), "person")
        snapshot(
            table,
            frame(spark, rows, "person string, source_id int, city string"),
            ["city"],
            as_of,
        )
        return table.read().collect()

    return take_snapshot


def test_only_tracked_column_changes_create_new_versions(take):
    take(
        FIRST,
        ("moves", 1, "x"),
        ("stays", 1, None),
        ("absent", 1, "x"),
        ("cleared", 1, "x"),
    )
    second_snapshot = [
        ("moves", 2, "y"),
        ("stays", 2, None),
        ("new", 2, "x"),
        ("cleared", 2, None),
    ]
    expected = [
        ("moves", 1, "x", FIRST, SECOND),
        ("moves", 2, "y", SECOND, None),
        ("stays", 1, None, FIRST, None),
        ("absent", 1, "x", FIRST, None),
        ("new", 2, "x", SECOND, None),
        ("cleared", 1, "x", FIRST, SECOND),
        ("cleared", 2, None, SECOND, None),
    ]
    assert_same_rows(take(SECOND, *second_snapshot), expected)
    assert_same_rows(take(SECOND, *second_snapshot), expected)


def test_versions_closed_in_earlier_months_are_not_rewritten(take, tmp_path):
    take(FIRST, ("a", 1, "x"))
    take(SECOND, ("a", 1, "y"))
    closed_files = data_files(tmp_path / "history/closed_month=2018-02")
    history = take(THIRD, ("a", 1, "x"))
    assert_same_rows(
        history,
        [
            ("a", 1, "x", FIRST, SECOND),
            ("a", 1, "y", SECOND, THIRD),
            ("a", 1, "x", THIRD, None),
        ],
    )
    assert (
        closed_files
        and data_files(tmp_path / "history/closed_month=2018-02") == closed_files
    )


def test_snapshot_rewrites_only_buckets_with_changed_keys(spark, take, tmp_path):
    people = [(f"p{i}", 1, "x") for i in range(100)]
    take(FIRST, *people)
    initial_files = data_files(tmp_path / "history")
    take(SECOND)
    take(SECOND, *people)
    assert data_files(tmp_path / "history") == initial_files and len(initial_files) == 8

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert len(take(THIRD, ("p0", 2, "y"), *people[1:])) == 101
    closed_partition, open_bucket = sorted(
        {
            name.split("/")[0]
            for name in initial_files ^ data_files(tmp_path / "history")
        }
    )
    assert closed_partition == "closed_month=2018-03" and open_bucket.startswith(
        "closed_month=open"
    )


def test_retry_with_different_rows_updates_version_in_place(take):
    take(FIRST, ("a", 1, "x"))
    assert take(FIRST, ("a", 2, "y")) == [("a", 2, "y", FIRST, None)]


def test_rejects_out_of_order_snapshot(take):
    take(SECOND, ("a", 1, "x"))
    with pytest.raises(ValueError, match="cannot follow"):
        take(FIRST, ("a", 1, "y"))


@pytest.mark.parametrize("rows", [[("a", 1, "x"), ("a", 2, "y")], [(None, 1, "x")]])
def test_snapshot_rejects_duplicate_or_null_keys(take, rows):
    with pytest.raises(Exception, match="null or repeated person"):
        take(FIRST, *rows)


def test_rebuild_history_matches_sequential_snapshots(spark):
    rng = Random(5)
    timestamps = [datetime(2018, 1, day) for day in range(1, 15)]
    source_rows = [
        (
            rng.choice("aaabcdefg"),
            source_id,
            rng.choice(["x", "y", None]),
            rng.choice(timestamps),
        )
        for source_id in range(120)
    ]
    expected, current_versions = [], {}
    for as_of in timestamps:
        visible_rows = sorted(
            (row for row in source_rows if row[3] <= as_of), key=lambda row: -row[1]
        )
        for person, row in {row[0]: row for row in visible_rows}.items():
            if person in current_versions and current_versions[person][2] == row[2]:
                continue
            if person in current_versions:
                current_versions[person][4] = as_of
            current_versions[person] = [*row[:3], as_of, None]
            expected.append(current_versions[person])
    source_df = frame(
        spark,
        source_rows,
        "person string, source_id int, city string, valid_from timestamp_ntz",
    )
    assert_same_rows(
        rebuild_history(source_df, "person", ["city"], prefer="source_id").collect(),
        expected,
    )


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark):
    versions = [
        ("a", "x", FIRST, SECOND),
        ("a", "y", SECOND, None),
        ("b", "z", SECOND, THIRD),
    ]
    history_df = frame(
        spark,
        versions,
        "person string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    lookups = [
        ("a", FIRST),
        ("a", SECOND),
        ("a", THIRD),
        ("b", FIRST),
        ("b", THIRD),
        ("a", None),
        (None, FIRST),
    ]
    events_df = frame(
        spark,
        [(n, *row) for n, row in enumerate(lookups)],
        "id int, person string, at timestamp_ntz",
    )
    actual = collect_as_dict(
        join_as_of(events_df, history_df, "person", F.col("at")), "id", "version.city"
    )
    assert actual == dict(enumerate(["x", "y", "y", None, None, None, None]))
