"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class Stopped(Exception):
    """Raised to simulate a killed job."""


def raise_stopped(*args, **kwargs):
    raise Stopped


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def data_files(folder: Path) -> set[str]:
    """List a folder's Parquet files recursively. Spark names them randomly, so equal sets mean none were rewritten."""
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*.parquet")}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
