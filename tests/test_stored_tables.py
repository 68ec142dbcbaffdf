from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import might_be_in
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import (
    ScratchChain,
    materialize,
    scratch_scope,
    shared_folder,
)
from tallyhouse.sources.stored import MonthlyTable, StoredTable
from tests.compare import assert_same_rows
from tests.helpers import data_files
from tests.marketplace import frame

JANUARY = date(2018, 1, 5)
FEBRUARY = date(2018, 2, 5)
MARCH = date(2018, 3, 5)
INITIAL_ROWS = [
    ("a", 1, JANUARY, "old"),
    ("b", 1, FEBRUARY, "old"),
    ("c", 1, MARCH, "old"),
    ("d", 1, None, "old"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(
        spark, values, "id string, line int, day date, note string"
    )


@pytest.fixture
def reopen(spark, tmp_path):
    """Provide a function that opens the table by path with no in-memory state, simulating a new run."""
    return lambda: MonthlyTable(spark, str(tmp_path / "table"), by="day")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "string(id DIV 2) AS id", "id % 2 AS line", "id % 20 = 0 AS is_wanted"
    )
    filtered_df = keys_df.where(
        might_be_in(keys_df.where("is_wanted"), ["id", "line"], 10_000)
    )
    counts = dict(filtered_df.groupBy("is_wanted").count().collect())
    assert counts[True] == 10_000 and counts[False] < 1900


def test_scratch_chain_keeps_only_latest_state(rows):
    chain = ScratchChain()
    first_df = chain.advance(rows(*INITIAL_ROWS))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert chain.advance(first_df.limit(2)).count() == 2 and not first_file.exists()


def test_replace_can_read_from_target_table(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(rows(*INITIAL_ROWS))
    table.replace(table.read().where("id < 'c'").select("id"))
    assert_same_rows(table.read().collect(), [("a",), ("b",)])
    assert data_files(tmp_path / "table.staging") == set()


def test_replace_rejects_directory_with_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/keep.txt").write_text("not a table")
    with pytest.raises(ValueError, match="already holds files"):
        StoredTable(spark, str(tmp_path / "notes")).replace(rows(*INITIAL_ROWS))
    assert (tmp_path / "notes/keep.txt").exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    def create_scratch_file(_=None):
        return Path(
            materialize(rows(INITIAL_ROWS[0])).inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_in_parallel(spark, create_scratch_file, [1, 2]).values(),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(
        shared_folder(spark).uri().removeprefix("file:")
    )


def test_hex_ids_are_compressed_on_disk(spark, reopen, tmp_path):
    row_count = 20_000
    ids_df = (
        spark.range(row_count, numPartitions=1)
        .selectExpr("md5(string(id)) AS id")
        .withColumn("day", F.lit(JANUARY))
    )
    for table in (reopen(), StoredTable(spark, str(tmp_path / "whole"))):
        table.replace(ids_df)
        assert (
            sum(
                file.stat().st_size
                for file in Path(table.folder.path).rglob("*.parquet")
            )
            < 0.7 * 32 * row_count
        )
