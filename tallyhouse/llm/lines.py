"""Deduplicate lines and runs of lines using winnowing (Schleimer et al., SIGMOD 2003).

Each window of ``min_lines`` line hashes selects its minimum as a fingerprint. Identical windows select the same line,
so each duplicate run shows up as a fingerprint with multiple positions. Those matches are then extended left and
right. All positions of a fingerprint are extended together by grouping on the lines they cover, so a footer shared
by a third of the corpus needs only an aggregation, with no pairwise comparisons.

A window cannot detect duplicates shorter than itself, so every line is also fingerprinted with a window size of 1.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_of, row_indices, concat_ranges
from tallyhouse.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_bytes,
    join_doc_results,
)
from tallyhouse.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SQL_TYPE,
    count_covered_positions,
    merge_span_lists,
    iter_uncovered_slices,
)
from tallyhouse.llm.tasks import (
    BatchIterator,
    iter_chunks,
    map_batches,
    with_computed_columns,
)
from tallyhouse.llm.words import hash_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, single_lines: bool = True
) -> DataFrame:
    """Remove duplicate lines and runs of at least ``min_lines`` lines from ``text``, keeping the first occurrence.

    Occurrences are ordered by document id, then by position in the text. Lines are split on LF, stripped of ASCII
    whitespace and compared by 64-bit hash. Blank lines neither count toward nor break a run, and are removed only
    inside one. Runs are detected on the original input. Adds ``n_lines`` (input line count), ``n_removed_lines`` and
    ``removed_runs`` (maximal half-open spans of line numbers). If ``single_lines`` is false, only runs are removed.

    Null and empty texts have no lines and are left unchanged. Rows with a null id are excluded from deduplication.
    Duplicate rows count as one document; different texts with the same id are ordered by hash.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts = select_keyed_texts(docs).where(F.col("doc.id").isNotNull())
    windows = {min_lines, 1} if single_lines else {min_lines}
    schema = f"{DOC_KEY_SCHEMA}, window int, fingerprint long, hashes array<long>, numbers array<long>"
    fingerprints = materialize(
        map_batches(texts, partial(_compute_fingerprints, windows=windows), schema)
    )
    runs = (
        _find_duplicate_runs(_find_fingerprint_matches(fingerprints))
        .groupBy("doc")
        .agg(F.collect_set("run").alias("removed_runs"))
    )
    schema = f"text binary, n_lines long, n_removed_lines long, removed_runs {SPANS_SQL_TYPE}"
    deduped = with_computed_columns(
        join_doc_results(docs, runs),
        _delete_line_runs,
        schema,
        text=text_bytes(),
        runs=F.col("removed_runs"),
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


def winnow(hashes: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum, given ``counts`` hashes per document."""
    starts = concat_ranges(offsets_of(counts)[:-1], np.maximum(counts - window + 1, 0))
    min_positions = starts
    for shift in range(1, window):
        min_positions = np.where(
            hashes[starts + shift] <= hashes[min_positions],
            starts + shift,
            min_positions,
        )
    return np.unique(min_positions)


def _compute_fingerprints(batches: BatchIterator, windows: set[int]) -> BatchIterator:
    """Emit a row per selected line, with the ``hashes`` and line ``numbers`` of all windows that contain it."""
    for chunk in iter_chunks(batches):
        non_blank_lines = [
            _get_non_blank_lines(text) for text in chunk["text"].to_pylist()
        ]
        counts = np.array([len(lines) for lines in non_blank_lines])
        line_numbers = np.fromiter(chain.from_iterable(non_blank_lines), np.int64)
        hashes = hash_values(
            [line for lines in non_blank_lines for line in lines.values()]
        ).view(np.int64)
        for window in windows:
            selected = winnow(hashes, counts, window)
            rows = row_indices(counts)[selected]
            offsets = offsets_of(counts)
            starts = np.maximum(selected - window + 1, offsets[rows])
            sizes = np.minimum(selected + window, offsets[rows + 1]) - starts
            context_indices = concat_ranges(starts, sizes)
            list_offsets = pa.array(offsets_of(sizes), pa.int32())
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(rows),
                    "window": np.full(len(selected), window, np.int32),
                    "fingerprint": hashes[selected],
                    "hashes": pa.ListArray.from_arrays(
                        list_offsets, hashes[context_indices]
                    ),
                    "numbers": pa.ListArray.from_arrays(
                        list_offsets, line_numbers[context_indices]
                    ),
                }
            )


def _find_fingerprint_matches(fingerprints: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once for the same window size."""
    join_keys = ["window", "fingerprint"]
    duplicate_keys = (
        fingerprints.groupBy(join_keys).count().where("count > 1").select(join_keys)
    )
    return lookup_join(fingerprints, duplicate_keys, join_keys, "left_semi")


def _find_duplicate_runs(matches: DataFrame) -> DataFrame:
    """Expand each match to every full window containing it, and return all but each window's first occurrence."""
    first, window = F.col("first"), F.col("window")
    exploded = matches.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.size("hashes") - window))
    )
    run = F.struct(
        F.get("numbers", first).alias("start"),
        (F.get("numbers", first + window - 1) + 1).alias("end"),
    )
    run_hash = F.xxhash64(F.slice("hashes", first + 1, window))
    candidates = exploded.select(run_hash.alias("lines"), "doc", run.alias("run"))
    occurrence = F.struct("doc", "run")
    earliest = candidates.groupBy("lines").agg(F.min(occurrence).alias("earliest"))
    return lookup_join(candidates, earliest, "lines", "inner").where(
        occurrence > F.col("earliest")
    )


def _split_lines(text: bytes | None) -> list[bytes]:
    return text.split(b"\n") if text else []


def _get_non_blank_lines(text: bytes | None) -> dict[int, bytes]:
    return {
        line_number: content
        for line_number, line in enumerate(_split_lines(text))
        if (content := line.strip())
    }


def _delete_line_runs(text: pa.BinaryArray, runs: pa.ListArray) -> dict:
    texts = text.to_pylist()
    merged_spans = merge_span_lists(runs)
    deduped_texts = [
        (
            b"\n".join(
                chain.from_iterable(
                    iter_uncovered_slices(_split_lines(doc_text), spans)
                )
            )
            if spans
            else doc_text
        )
        for doc_text, spans in zip(texts, merged_spans)
    ]
    return {
        "text": pa.array(deduped_texts, pa.binary()),
        "n_lines": np.array(
            [doc_text.count(b"\n") + 1 if doc_text else 0 for doc_text in texts],
            np.int64,
        ),
        "n_removed_lines": count_covered_positions(merged_spans),
        "removed_runs": pa.array(merged_spans, SPANS_ARROW_TYPE),
    }
