"""Window functions for groups too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and an unpartitioned window sorts the whole table
in one. ``with_window_measures`` instead range-partitions the table into even blocks, regardless of key boundaries.
Each *segment*, the rows of one key in one block, is windowed independently. The few keys that span a block
boundary are then corrected using one summary row per segment.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import null_safe_equal
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Minimum target block size, so small tables are not split.
FEWEST_BLOCK_ROWS = 50_000

# Bounds the collected sample and the broadcast corrections, regardless of table size.
MAX_BLOCKS = 2**14

_PLACE = "_place"
_GROUP = "_group"
_BLOCK = "_block"
_SAMPLES_PER_BLOCK = 8
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Measure(ABC):
    """A window function that can be computed per segment."""

    @abstractmethod
    def within(self, segment_window: WindowSpec) -> Column:
        """Return the partial result, treating the segment as the whole group."""

    @abstractmethod
    def correction(self, summary_window: WindowSpec) -> Column:
        """Return the correction for the group's other segments: a window function over per-segment aggregates."""

    @abstractmethod
    def corrected(self, partial: Column, correction: Column) -> Column:
        """Return the final result. ``correction`` is null where none applies."""


class RunningSum(Measure):
    """The cumulative sum through the current row, treating null as 0."""

    def __init__(self, value: Column | str):
        self.sum = F.sum(coalesce_zero(value))

    def within(self, segment_window: WindowSpec) -> Column:
        return self.sum.over(
            segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def correction(self, summary_window: WindowSpec) -> Column:
        return F.sum(self.sum).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def corrected(self, partial: Column, correction: Column) -> Column:
        return partial + coalesce_zero(correction)


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


class RunningMax(Measure):
    """The cumulative maximum through the current row, or null before the first non-null value."""

    def __init__(self, value: Column | str):
        self.max = F.max(value)

    def within(self, segment_window: WindowSpec) -> Column:
        return self.max.over(
            segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def correction(self, summary_window: WindowSpec) -> Column:
        return F.max(self.max).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def corrected(self, partial: Column, correction: Column) -> Column:
        return F.greatest(partial, correction)


class GroupSum(Measure):
    """The sum over the whole group, treating null as 0."""

    def __init__(self, value: Column | str):
        self.sum = F.sum(coalesce_zero(value))

    def within(self, segment_window: WindowSpec) -> Column:
        return self.sum.over(
            segment_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def correction(self, summary_window: WindowSpec) -> Column:
        return F.sum(self.sum).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def corrected(self, partial: Column, correction: Column) -> Column:
        return F.coalesce(correction, partial)


class GroupSize(GroupSum):
    """The number of rows in the group."""

    def __init__(self):
        super().__init__(F.lit(1))


class _OffsetMeasure(Measure):
    def __init__(self, *columns: str):
        self.row = F.struct(*columns)

    def corrected(self, partial: Column, correction: Column) -> Column:
        return F.coalesce(partial, correction)


class Lag(_OffsetMeasure):
    """The named columns of the previous row, as a struct; null for a group's first row."""

    def within(self, segment_window: WindowSpec) -> Column:
        return F.lag(self.row).over(segment_window)

    def correction(self, summary_window: WindowSpec) -> Column:
        return F.lag(F.max_by(self.row, _PLACE)).over(summary_window)


class Lead(_OffsetMeasure):
    """The named columns of the next row, as a struct; null for a group's last row."""

    def within(self, segment_window: WindowSpec) -> Column:
        return F.lead(self.row).over(segment_window)

    def correction(self, summary_window: WindowSpec) -> Column:
        return F.lead(F.min_by(self.row, _PLACE)).over(summary_window)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed for each key; without keys, the whole table is one group.

    ``order`` is ascending with nulls first and must have no ties. Negate a number to sort it descending.
    """
    keyed_rows = materialize(rows).withColumns(
        {_PLACE: F.struct(*keys, *order), _GROUP: F.xxhash64(F.lit(0), *keys)}
    )
    boundaries = _sample_block_boundaries(keyed_rows)
    blocks = _with_block(keyed_rows, boundaries)
    segment_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    partials = blocks.withColumns(
        {name: measure.within(segment_window) for name, measure in measures.items()}
    )
    if not boundaries:
        return partials.select(*rows.columns, *measures)
    # Safe to broadcast: at most two rows per boundary, and fewer than MAX_BLOCKS boundaries.
    corrections = F.broadcast(_boundary_corrections(blocks, boundaries, keys, measures))
    joined = partials.alias("own").join(
        corrections.alias("cut"), null_safe_equal([*keys, _BLOCK], "own", "cut"), "left"
    )
    results = (
        measure.corrected(F.col(f"own.{name}"), F.col(f"cut.{name}")).alias(name)
        for name, measure in measures.items()
    )
    return joined.select(*(f"own.{name}" for name in rows.columns), *results)


def _block_count(spark: SparkSession, rows: int) -> int:
    """Return a power-of-two block count: up to four per shuffle partition, if there are enough rows."""
    target_count = max(
        min(4 * shuffle_partitions(spark), rows // FEWEST_BLOCK_ROWS, MAX_BLOCKS), 1
    )
    return 2 ** (target_count.bit_length() - 1)


def _sample_block_boundaries(keyed_rows: DataFrame) -> list[Row]:
    """Return the upper bound (``text`` and ``group``) of every block but the last, taken from a sorted sample."""
    row_count = keyed_rows.count()
    block_count = _block_count(keyed_rows.sparkSession, row_count)
    if block_count == 1:
        return []
    fraction = min(1.0, block_count * _SAMPLES_PER_BLOCK / row_count)
    boundary_struct = F.struct(
        _PLACE,
        F.to_json(_PLACE, _MICROSECOND_TIMESTAMP_OPTIONS).alias("text"),
        F.col(_GROUP).alias("group"),
    )
    sorted_candidates = F.transform(
        F.sort_array(F.collect_list(boundary_struct)),
        lambda row: row.dropFields(_PLACE),
    )
    sample = keyed_rows.sample(fraction, seed=0).agg(sorted_candidates).first()[0]
    return (
        [sample[len(sample) * index // block_count] for index in range(1, block_count)]
        if sample
        else []
    )


def _with_block(keyed_rows: DataFrame, boundaries: Sequence[Row]) -> DataFrame:
    """Assign each row to a block by binary search, with one column expression per search level.

    The boundaries are constants, so a retried task assigns the same blocks. Each level's boundaries are passed as one
    JSON literal, which Spark constant-folds into an array; thousands of separate literals would take minutes to plan.
    """
    boundary_array_type = ArrayType(keyed_rows.schema[_PLACE].dataType)
    block = F.col(_BLOCK)
    keyed_rows, stride = keyed_rows.withColumn(_BLOCK, F.lit(0)), len(boundaries) + 1
    while stride > 1:
        midpoints_json = ",".join(
            boundary.text for boundary in boundaries[stride // 2 - 1 :: stride]
        )
        midpoint = F.from_json(
            F.lit(f"[{midpoints_json}]"),
            boundary_array_type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )[block]
        keyed_rows = keyed_rows.withColumn(
            _BLOCK, 2 * block + (F.col(_PLACE) > midpoint).cast("int")
        )
        stride //= 2
    return keyed_rows


def _boundary_corrections(
    blocks: DataFrame,
    boundaries: Sequence[Row],
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one correction row per segment of each group that contains a block boundary."""
    boundary_groups = (
        ", ".join(map(str, {boundary.group for boundary in boundaries})) or "NULL"
    )
    summary_window = Window.partitionBy(*keys, _GROUP).orderBy(_BLOCK)
    segments = blocks.where(f"{_GROUP} IN ({boundary_groups})").groupBy(
        *keys, _GROUP, _BLOCK
    )
    return segments.agg(
        *(
            measure.correction(summary_window).alias(name)
            for name, measure in measures.items()
        )
    )


def tile(position: Column, size: Column, tile_count: int) -> Column:
    """Compute ``ntile`` from a row number and group size. The first ``size % tile_count`` tiles get an extra row."""
    base_size = F.call_function("div", size, F.lit(tile_count))
    boundary_checks = (
        position > base_size * index + F.least(size % tile_count, F.lit(index))
        for index in range(1, tile_count)
    )
    return sum(
        (is_past_boundary.cast("int") for is_past_boundary in boundary_checks), F.lit(1)
    )
