"""Benchmark decontamination with a distributed positional inverted index of the training documents.

The index is partitioned by document: each row is a segment holding the posting lists for a few megabytes of text.
Postings are never shuffled during indexing or search, and the segment size bounds the posting list of even the most
frequent word. The index is built once and can be searched for any number of benchmarks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import merge_spans, offsets_of, concat_ranges
from tallyhouse.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    unique_column_name,
    select_keyed_texts,
    text_bytes,
    join_doc_results,
)
from tallyhouse.llm.postings import Segment, encode_segment, tokenize_for_index
from tallyhouse.llm.tasks import BatchIterator, iter_chunks, map_batches
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize, scratch_path

_SEGMENT_BYTES = 4 * 2**20
_POSTING_COLUMNS = ("terms", "lengths", "frequencies", "gaps")

# By default Parquet buffers 100 rows before its first size check, and readers hold a whole row group in memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` in scratch space and add the columns of ``PositionalIndex.contamination`` to every row.

    Null texts in either input have no words. Rows with null or duplicate ids are checked by text like any other row.
    """
    index = PositionalIndex.write(docs, scratch_path(docs.sparkSession, "index"))
    return join_doc_results(docs, index.contamination(benchmark, window, slop))


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, unchanged. Null and empty texts are kept.

    The anti join uses only the contaminated documents' keys, so no text is shuffled if Spark can broadcast them.
    """
    index = PositionalIndex.write(docs, scratch_path(docs.sparkSession, "index"))
    join_key = unique_column_name(docs, "key")
    contaminated = materialize(
        index.search(benchmark, window, slop)
        .select(F.col("doc").alias(join_key))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(join_key, doc_key()), contaminated, join_key, "left_anti"
    ).drop(join_key)


class PositionalIndex:
    """A persisted inverted index. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.parquet(path)

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word in ``docs`` and write the index to a new directory."""
        schema = ", ".join(
            [
                f"docs array<struct<{DOC_KEY_SCHEMA}, n_words: long>>",
                *(f"{name} binary" for name in _POSTING_COLUMNS),
            ]
        )
        map_batches(select_keyed_texts(docs), _build_segments, schema).write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self,
        benchmark: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 4 * 2**20,
    ) -> DataFrame:
        """Return the half-open word spans that match a benchmark window, as ``doc, item_id, start, end, exact``.

        ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or the whole
        item if it is shorter. Up to ``slop`` intervening words are allowed, but such a match is not ``exact``.
        Overlapping or adjacent matches with the same item and ``exact`` flag are merged. Items are broadcast in blocks
        of about ``block_bytes``, and each block requires one scan of the index.
        """
        items = (
            benchmark.select("item_id", text_bytes().alias("text"))
            .where("length(text) > 0")
            .distinct()
        )
        n_blocks = (
            items.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // block_bytes + 1
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = (
            f"{DOC_KEY_SCHEMA}, item_id {id_type}, start long, end long, exact boolean"
        )
        match_dfs = []
        for block in range(n_blocks):
            block_items = items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            ).toArrow()
            windows = items.sparkSession.sparkContext.broadcast(
                _BenchmarkWindows.of(block_items, window)
            )
            match_dfs.append(
                materialize(
                    map_batches(
                        self.segments,
                        partial(_search, windows=windows, slop=slop),
                        schema,
                    )
                )
            )
            windows.destroy()
        return union_all(match_dfs)

    def contamination(
        self, benchmark: DataFrame, window: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return each ``doc`` with ``n_words``, ``n_hit`` (matched word count), ``item_ids`` and ``contaminated``.

        ``item_ids`` are distinct and sorted. An item with a null id counts towards ``n_hit`` but is not listed.
        """
        matches_by_doc = self.search(benchmark, window, slop).groupBy("doc")
        hits = matches_by_doc.agg(
            _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return lookup_join(
            self.segments.select(F.inline("docs")).distinct(), hits, "doc"
        ).select(
            "doc",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Each item's distinct windows as indices into ``terms``, with one (item indices, matrix) pair per window length."""

    item_ids: pa.Array
    terms: pa.BinaryArray
    groups: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkWindows:
        words = tokenize_for_index(items["text"].combine_chunks())
        groups = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length).astype(np.int32)
            window_counts = words.counts[item_indices] - length + 1
            terms = words.ids[
                concat_ranges(words.offsets[item_indices], window_counts)[:, None]
                + np.arange(length)
            ]
            distinct = np.unique(
                np.column_stack([np.repeat(item_indices, window_counts), terms]), axis=0
            )
            groups.append((distinct[:, 0], distinct[:, 1:]))
        return cls(items["item_id"].combine_chunks(), words.vocabulary, groups)


def _build_segments(batches: BatchIterator) -> BatchIterator:
    for chunk in iter_chunks(batches, chunk_bytes=_SEGMENT_BYTES):
        words = tokenize_for_index(chunk["text"])
        docs = pa.record_batch(
            {"doc": chunk["doc"], "n_words": words.counts}
        ).to_struct_array()
        posting_columns = {
            name: [content] for name, content in encode_segment(words).items()
        }
        yield pa.record_batch(
            {"docs": pa.ListArray.from_arrays([0, len(docs)], docs), **posting_columns}
        )


def _search(
    batches: BatchIterator, windows: Broadcast[_BenchmarkWindows], slop: int
) -> BatchIterator:
    for batch in batches:
        for row in range(len(batch)):
            segment = Segment(*(batch[name][row].as_py() for name in _POSTING_COLUMNS))
            yield _search_segment(
                segment, batch["docs"][row].values, windows.value, slop
            )


def _search_segment(
    segment: Segment, docs: pa.StructArray, windows: _BenchmarkWindows, slop: int
) -> pa.RecordBatch:
    doc_starts = offsets_of(docs.field("n_words").to_numpy())
    # Merge all spans on one axis. Each (item, exact) group gets its own range, and padding separates the documents.
    padded_starts = doc_starts + np.arange(len(doc_starts))
    group_stride = padded_starts[-1]
    spans = np.empty((2, 0), np.int64)
    segment_term_ids = (
        pc.index_in(windows.terms, segment.terms).fill_null(-1).to_numpy()
    )
    for item_indices, terms in windows.groups:
        has_all_terms = (segment_term_ids[terms] >= 0).all(axis=1)
        base_groups = 2 * item_indices[has_all_terms].astype(np.int64)
        for phrase, start, end in segment.find(
            segment_term_ids[terms[has_all_terms]].astype(np.int64), slop
        ):
            doc_idx = doc_starts.searchsorted(start, "right") - 1
            offset = (
                base_groups[phrase] + (end - start == terms.shape[1])
            ) * group_stride + doc_idx
            new_spans = np.stack([start + offset, end + offset])[
                :, end <= doc_starts[doc_idx + 1]
            ]
            spans = np.stack(merge_spans(*np.hstack([spans, new_spans])))
    (group, _), (start, end) = np.divmod(spans, group_stride)
    doc_idx = padded_starts.searchsorted(start, "right") - 1
    return pa.record_batch(
        {
            "doc": docs.field("doc").take(doc_idx),
            "item_id": windows.item_ids.take(group // 2),
            "start": start - padded_starts[doc_idx],
            "end": end - padded_starts[doc_idx],
            "exact": group % 2 == 1,
        }
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of the spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    initial = F.expr("named_struct('total', 0L, 'reach', 0L)")
    return F.aggregate(F.sort_array(spans), initial, add_span)["total"]
