import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import quantiles, windows
from tallyhouse.operators.windows import (
    GroupSize,
    GroupSum,
    Lead,
    Lag,
    RowNumber,
    RunningSum,
    with_window_measures,
    tile,
)
from tests.compare import assert_same_rows
from tests.marketplace import frame

SCHEMA = "key string, at timestamp_ntz, id int, value int"


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = Random(count)
    keys = ["hot"] * 6 + [None, "", 'a"\\\n', "\uff5e", "\U0001f600"]
    timestamps = [
        None,
        *(datetime(2017, 10, 15) + timedelta(microseconds=step) for step in range(9)),
    ]
    return [
        (
            rng.choice([*keys, f"k{row_id}"]),
            rng.choice(timestamps),
            row_id,
            rng.choice([None, *range(-5, 40)]),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("count", "block_rows"), [(0, 1), (3, 1), (700, 1), (700, 10_000)]
)
def test_window_measures_match_native_window_functions(
    spark, monkeypatch, keys, count, block_rows
):
    monkeypatch.setattr(windows, "FEWEST_BLOCK_ROWS", block_rows)
    df = frame(spark, generate_skewed_rows(count), SCHEMA)
    value = F.coalesce("value", F.lit(0))
    actual_df = with_window_measures(
        df,
        keys,
        ["at", -F.col("id")],
        number=RowNumber(),
        running=RunningSum("value"),
        record=windows.RunningMax("value"),
        size=GroupSize(),
        whole=GroupSum("value"),
        before=Lag("value"),
        after=Lead("value"),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("at", F.desc("id"))
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum(value).over(ordered_window),
        F.max("value").over(ordered_window),
        F.count("*").over(partition_window),
        F.sum(value).over(partition_window),
        F.lag(F.struct("value")).over(ordered_window),
        F.lead(F.struct("value")).over(ordered_window),
    )
    assert collect_sorted_by_id(actual_df) == collect_sorted_by_id(expected_df)


def collect_sorted_by_id(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[2])


@pytest.mark.parametrize("tiles", [1, 4, 5])
def test_tile_matches_ntile(spark, tiles):
    df = frame(
        spark,
        [(size, n + 1) for size in range(14) for n in range(size)],
        "size bigint, position bigint",
    )
    ntile = F.ntile(tiles).over(Window.partitionBy("size").orderBy("position"))
    results = df.select(tile(F.col("position"), F.col("size"), tiles), ntile).collect()
    assert all(actual == expected for actual, expected in results)


def test_quantiles_are_exact(spark):
    rows = generate_skewed_rows(900)
    groups = defaultdict(list)
    for key, _, _, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        (key, len(values), statistics.fmean(values), statistics.median(values))
        + tuple(
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            for percent in (50, 99)
        )
        for key, values in groups.items()
    ]
    actual_df = quantiles.distribution(
        frame(spark, rows, SCHEMA), ["key"], "value"
    ).agg(
        quantiles.size(),
        quantiles.mean(),
        quantiles.median(),
        quantiles.percentile(50),
        quantiles.percentile(99),
    )
    assert_same_rows(actual_df.collect(), expected)
