"""Find candidate block pairs by routing every repeated window to one earlier block that contains it.

Block ``b`` of a document contains the windows that start from word ``b * block_windows`` up to the start of the next
block. Window hashes are reduced to their first occurrence per chunk before the shuffle and per bucket after it. At
both stages, later occurrences are routed to the first, so even a window shared by a third of the corpus is shuffled
only once per chunk.

Hashes are batched into messages, one per sender and bucket. With very many buckets each message would hold a single
hash, so the shuffle then runs in several rounds: the bucket id is split into digits, and each round resolves one.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, run_starts, mix64
from tallyhouse.llm.tasks import BatchIterator, iter_chunks, map_batches
from tallyhouse.llm.words import TokenizedWords, hash_values

_CHUNK_BYTES = 4 * 2**20

# A word takes at least two bytes, so a bucket is expected to hold under two million distinct windows.
TEXT_BYTES_PER_BUCKET = 4 * 2**20
MOST_PARCELS_PER_SENDER = 2048

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROUTE_COLUMNS = ("doc_id", "block", "source_id", "source_block")
_MESSAGE_SCHEMA = "bucket long, hashes binary, holders binary, routes binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "holders": pa.binary(),
        "routes": pa.binary(),
    }
)


class _HashedWindows(NamedTuple):
    hashes: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _HashedWindows:
        return _HashedWindows(*(column[rows] for column in self))


def compute_block_routes(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return ``doc_id, block, source_id, source_block`` for keyed texts with ids. The source has the smaller id."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
    digits = max(math.ceil(math.log(num_buckets, MOST_PARCELS_PER_SENDER)), 1)
    base = math.ceil(num_buckets ** (1 / digits))
    emit = partial(
        _emit_messages,
        window=window,
        block_windows=block_windows,
        base=base,
        digits=digits,
    )
    # First occurrences depend on chunk boundaries, so a retried task must see its rows in the same order.
    messages = map_batches(
        texts.sortWithinPartitions("doc.id", "doc.text_hash"), emit, _MESSAGE_SCHEMA
    )
    for digit in range(1, digits):
        messages = _shuffle_messages(messages, base, digit)
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return messages.groupBy("bucket").applyInArrow(_reduce_to_routes, schema).distinct()


def _emit_messages(
    batches: BatchIterator, window: int, block_windows: int, base: int, digits: int
) -> BatchIterator:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        first_occurrences, routes = _find_first_occurrences(
            _hash_windows(chunk, window, block_windows)
        )
        yield from _partition_into_messages(
            first_occurrences, routes, int(rng.integers(base**digits)), base, digit=0
        ).to_batches()


def _shuffle_messages(messages: DataFrame, base: int, digit: int) -> DataFrame:
    def merge_and_repartition(arrived: pa.Table) -> pa.Table:
        return _partition_into_messages(
            *_merge_messages(arrived), arrived["bucket"][0].as_py(), base, digit
        )

    return messages.groupBy("bucket").applyInArrow(
        merge_and_repartition, _MESSAGE_SCHEMA
    )


def _reduce_to_routes(arrived: pa.Table) -> pa.Table:
    return pa.table(dict(zip(_ROUTE_COLUMNS, _merge_messages(arrived)[1].T)))


def _merge_messages(messages: pa.Table) -> tuple[_HashedWindows, np.ndarray]:
    """Return the first occurrences across the messages, and the union of new and incoming routes."""
    windows, incoming_routes = zip(*map(_deserialize_message, messages.to_pylist()))
    first_occurrences, new_routes = _find_first_occurrences(
        _HashedWindows(*map(np.concatenate, zip(*windows)))
    )
    return first_occurrences, _deduplicate_routes(
        np.concatenate([new_routes, *incoming_routes])
    )


def _partition_into_messages(
    windows: _HashedWindows,
    routes: np.ndarray,
    sender_bucket: int,
    base: int,
    digit: int,
) -> pa.Table:
    """Partition windows into one message per destination bucket.

    The destination is ``sender_bucket`` with one digit replaced by the same digit of the hash. Existing routes are
    distributed round-robin across the messages.
    """
    place_value = base**digit
    hash_digits = (windows.hashes // place_value % base).astype(
        np.min_scalar_type(base)
    )
    order = np.argsort(hash_digits, kind="stable")
    windows, hash_digits = windows.take(order), hash_digits[order]
    starts = np.flatnonzero(run_starts(hash_digits))
    bucket_offset = sender_bucket - sender_bucket // place_value % base * place_value
    messages = [
        _serialize_message(
            bucket_offset + int(hash_digits[start]) * place_value,
            windows.take(slice(start, end)),
            routes[i :: len(starts)],
        )
        for i, (start, end) in enumerate(pairwise([*starts, len(hash_digits)]))
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)


def _serialize_message(
    bucket: int, windows: _HashedWindows, routes: np.ndarray
) -> dict:
    deltas = np.diff([windows.doc_ids, windows.blocks], prepend=0)
    compressed_deltas = zstandard.compress(deltas.tobytes(), 1)
    return {
        "bucket": bucket,
        "hashes": windows.hashes.tobytes(),
        "holders": compressed_deltas,
        "routes": routes.tobytes(),
    }


def _deserialize_message(parcel: dict) -> tuple[_HashedWindows, np.ndarray]:
    deltas = np.frombuffer(zstandard.decompress(parcel["holders"]), np.int64).reshape(
        2, -1
    )
    windows = _HashedWindows(
        np.frombuffer(parcel["hashes"], np.uint64), *deltas.cumsum(axis=1)
    )
    return windows, np.frombuffer(parcel["routes"], np.int64).reshape(
        -1, len(_ROUTE_COLUMNS)
    )


def _hash_windows(
    chunk: pa.RecordBatch, window: int, block_windows: int
) -> _HashedWindows:
    words = TokenizedWords(chunk["text"])
    word_hashes = hash_values(words.vocabulary.to_pylist())[words.ids]
    rolling_hashes = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for shift in range(window):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - window + 1, 0)
    doc_ids = np.repeat(chunk["doc"].field("id").to_numpy(), counts)
    return _HashedWindows(
        mix64(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]),
        doc_ids,
        concat_ranges(0, counts) // block_windows,
    )


def _find_first_occurrences(
    windows: _HashedWindows,
) -> tuple[_HashedWindows, np.ndarray]:
    """Return each hash's blocks in the first document containing it, and routes to one of them from later documents.

    All of those blocks are retained, since each needs a route if an even earlier document is found.
    """
    hash_order = np.argsort(windows.hashes)
    is_run_start = run_starts(windows.hashes[hash_order])
    duplicate_rows = hash_order[~(is_run_start & np.roll(is_run_start, -1))]
    duplicate_rows = duplicate_rows[np.lexsort(windows.take(duplicate_rows)[::-1])]
    is_first = run_starts(windows.hashes[duplicate_rows])
    duplicates = windows.take(duplicate_rows)
    first = windows.take(duplicate_rows[is_first][np.cumsum(is_first) - 1])
    routes = np.column_stack(
        [duplicates.doc_ids, duplicates.blocks, first.doc_ids, first.blocks]
    )
    is_later_doc = duplicates.doc_ids > first.doc_ids
    keep_mask = np.ones(len(hash_order), bool)
    keep_mask[duplicate_rows] = ~is_later_doc & run_starts(*duplicates)
    return windows.take(keep_mask), _deduplicate_routes(routes[is_later_doc])


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes[np.lexsort(routes.T)]
    return routes[run_starts(*routes.T)]
