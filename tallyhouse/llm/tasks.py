"""Helpers for running NumPy and Arrow code in Spark tasks, on chunks sized independently of the partitions."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import slice_by_budget
from tallyhouse.llm.documents import unique_column_name
from tallyhouse.workers import ship_package

BatchIterator = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20

# Per-row overhead added to the content size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    content_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> BatchIterator:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of the binary column ``content_col``."""
    for batch in batches:
        sizes = pc.binary_length(batch[content_col]).fill_null(0).to_numpy()
        for row_slice in slice_by_budget(sizes + _ROW_BYTES, chunk_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[BatchIterator], BatchIterator],
    schema: str | StructType,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema``, which ``compute(**inputs)`` returns as a dict for each chunk.

    The first input must be binary and determines the chunk boundaries. Only the input columns are sent to Python.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    input_names = list(inputs)

    def compute_chunk(chunk: pa.RecordBatch) -> pa.Array:
        return (
            pa.record_batch(compute(**{name: chunk[name] for name in input_names}))
            .select(output_schema.names)
            .to_struct_array()
        )

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            compute_chunk,
            iter_chunks(
                map(pa.RecordBatch.from_struct_array, batches),
                input_names[0],
                chunk_bytes,
            ),
        )
        _release_memory()

    # Spark would re-evaluate a deterministic UDF in every filter on its result.
    compute_udf = F.arrow_udf(process_partition, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    df = df.withColumn(
        result_col,
        compute_udf(F.struct(*(column.alias(name) for name, column in inputs.items()))),
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def _release_memory() -> None:
    """Release freed memory to the OS, so an idle worker's peak usage does not keep counting against its executor."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
