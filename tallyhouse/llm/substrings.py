"""Substring deduplication using suffix automata built from reference shards.

Streaming every document through every shard's automaton would take quadratic time. Instead, documents are split into
overlapping blocks, and ``routing`` first finds the candidate matches. Reference blocks are packed into shards, most
referenced first, and each block is streamed only through the shards it was routed to. Its matching statistics,
computed on the actual words, determine which spans are removed.

The automata of the most referenced shards are broadcast, up to a size limit, so their blocks are matched without a
shuffle. Each remaining shard is replicated across as many tasks as its number of streamed blocks requires.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_bytes,
    join_doc_results,
)
from tallyhouse.llm.routing import compute_block_routes
from tallyhouse.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SQL_TYPE,
    count_covered_positions,
    merge_span_lists,
    iter_uncovered_slices,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.tasks import (
    BatchIterator,
    iter_chunks,
    map_batches,
    with_computed_columns,
)
from tallyhouse.llm.words import TokenizedWords
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import RowNumber, with_window_measures
from tallyhouse.sources.scratch import materialize

_MAX_BROADCAST_SHARDS = 1024
_MATCHES_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning options for partitioning the work. They do not affect the result."""

    # Number of windows that start in each block.
    block_windows: int = 128
    # Number of reference blocks per automaton.
    shard_blocks: int = 256
    # Target number of blocks that one task streams through a shard replica.
    lane_blocks: int = 4096
    # Maximum bytes of reference text whose automata are broadcast. The automata are about seven times larger.
    broadcast_bytes: int = 2 * 2**20


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words also found in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original input, before any
    removal. Whitespace following a removed word is removed too. Adds ``n_words`` (of the input), ``n_removed`` and
    ``removed_spans``, the maximal half-open spans of word positions.

    A null text stays null and has no words. Rows with a null id are left unchanged and never used as references.
    Matches between rows with the same id are ignored, as are repeats within a single text.
    """
    texts = select_keyed_texts(docs).where(F.col("doc.id").isNotNull())
    routes = materialize(compute_block_routes(texts, min_words, sharding.block_windows))
    blocks = materialize(_route_blocks(texts, routes, min_words, sharding))
    matches = _find_maximal_matches(blocks, min_words, sharding)
    spans = matches.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("removed_spans")
    )
    schema = (
        f"text binary, n_words long, n_removed long, removed_spans {SPANS_SQL_TYPE}"
    )
    deduplicated = with_computed_columns(
        join_doc_results(docs, spans),
        _remove_spans,
        schema,
        text=text_bytes(),
        spans=F.col("removed_spans"),
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _route_blocks(
    texts: DataFrame, routes: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return each block's text and ``shard``, with ``is_reference`` separating reference from streamed blocks."""
    source_keys = ["source_id", "source_block"]
    # Bin the reference counts so that adjacent blocks referenced by the same duplicates share a shard.
    tiers = routes.groupBy(*source_keys).agg(
        (-F.floor(F.log(8.0, F.count("*")))).alias("tier")
    )
    shard = F.floor((F.col("rank") - 1) / sharding.shard_blocks).alias("shard")
    shard_assignments = materialize(
        with_window_measures(
            tiers, [], ["tier", *source_keys], rank=RowNumber()
        ).select(*source_keys, shard)
    )
    references = shard_assignments.toDF("doc_id", "block", "shard").withColumn(
        "is_reference", F.lit(True)
    )
    streamed = (
        lookup_join(routes, shard_assignments, source_keys, "inner")
        .drop(*source_keys)
        .withColumn("is_reference", F.lit(False))
    )
    uses = F.collect_set(F.struct("block", "shard", "is_reference")).alias("uses")
    uses_by_doc = references.unionByName(streamed).groupBy("doc_id").agg(uses)
    return map_batches(
        lookup_join(
            texts.withColumn("doc_id", F.col("doc.id")), uses_by_doc, "doc_id", "inner"
        ),
        partial(
            _extract_blocks, window=min_words, block_windows=sharding.block_windows
        ),
        f"{DOC_KEY_SCHEMA}, shard long, is_reference boolean, first_word long, text binary",
    ).distinct()


def _extract_blocks(
    batches: BatchIterator, window: int, block_windows: int
) -> BatchIterator:
    for chunk in iter_chunks(batches):
        words, uses = TokenizedWords(chunk["text"]), chunk["uses"].flatten()
        rows = chunk["uses"].value_parent_indices().to_numpy()
        first_word = uses.field("block").to_numpy() * block_windows
        # The block may be out of bounds for a text that shares its id with a longer one.
        in_bounds = np.flatnonzero(first_word < words.counts[rows])
        rows = rows[in_bounds]
        uses = uses.take(in_bounds)
        first_word = first_word[in_bounds]
        first = words.offsets[rows] + first_word
        last = (
            np.minimum(first + block_windows + window - 1, words.offsets[rows + 1]) - 1
        )
        byte_ranges = zip(words.starts[first], words.starts[last] + words.lengths[last])
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(rows),
                "shard": uses.field("shard"),
                "is_reference": uses.field("is_reference"),
                "first_word": first_word,
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _find_maximal_matches(
    blocks: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the maximal matches of each streamed block against its shard."""
    is_reference = F.col("is_reference")
    shard_stats = materialize(
        blocks.groupBy("shard").agg(
            F.sum(F.when(is_reference, F.octet_length("text"))).alias(
                "reference_bytes"
            ),
            F.ceil(F.count_if(~is_reference) / sharding.lane_blocks).alias("lanes"),
        )
    )
    sizes = (
        row.reference_bytes
        for row in shard_stats.orderBy("shard").take(_MAX_BROADCAST_SHARDS)
    )
    is_broadcast = F.col("shard") < sum(
        total <= sharding.broadcast_bytes for total in accumulate(sizes)
    )

    pickled_automata = (
        blocks.where(is_broadcast & is_reference)
        .groupBy("shard")
        .applyInArrow(_build_pickled_automaton, "shard long, data binary")
    )
    automata = blocks.sparkSession.sparkContext.broadcast(
        dict(pickled_automata.collect())
    )
    broadcast_matches = map_batches(
        blocks.where(is_broadcast & ~is_reference).sortWithinPartitions("shard"),
        partial(_match_with_broadcast, automata=automata, min_words=min_words),
        _MATCHES_SCHEMA,
    )

    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    block_salt = F.array(F.pmod(F.xxhash64("doc", "first_word"), F.col("lanes")))
    remaining_blocks = lookup_join(
        blocks.where(~is_broadcast), shard_stats.select("shard", "lanes"), "shard"
    )
    salted_blocks = remaining_blocks.withColumn(
        "lane", F.explode(F.when(is_reference, all_salts).otherwise(block_salt))
    )
    shuffle_matches = salted_blocks.groupBy("shard", "lane").applyInArrow(
        lambda group: _match_shard_group(group, min_words), _MATCHES_SCHEMA
    )
    return broadcast_matches.union(shuffle_matches)


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        (block["doc"]["id"], block["text"].split()) for block in references.to_pylist()
    )


def _build_pickled_automaton(references: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": references["shard"][:1],
            "data": [pickle.dumps(_build_automaton(references))],
        }
    )


def _match_with_broadcast(
    batches: BatchIterator, automata: Broadcast[dict[int, bytes]], min_words: int
) -> BatchIterator:
    load_automaton = lru_cache(maxsize=1)(
        lambda shard: pickle.loads(automata.value[shard])
    )
    for chunk in iter_chunks(batches):
        for shard in chunk["shard"].unique().to_pylist():
            blocks = pa.Table.from_batches(
                [chunk.filter(pc.equal(chunk["shard"], shard))]
            )
            yield from _match_blocks(
                load_automaton(shard), blocks, min_words
            ).to_batches()


def _match_shard_group(group: pa.Table, min_words: int) -> pa.Table:
    is_reference = group["is_reference"]
    return _match_blocks(
        _build_automaton(group.filter(is_reference)),
        group.filter(pc.invert(is_reference)),
        min_words,
    )


def _match_blocks(
    automaton: SuffixAutomaton, blocks: pa.Table, min_words: int
) -> pa.Table:
    matches = [
        (row, block["first_word"] + start, block["first_word"] + end)
        for row, block in enumerate(
            blocks.select(["doc", "first_word", "text"]).to_pylist()
        )
        for start, end in automaton.maximal_matches(
            block["text"].split(), block["doc"]["id"], min_words
        )
    ]
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table({"doc": blocks["doc"].take(rows), "start": starts, "end": ends})


def _remove_spans(text: pa.BinaryArray, spans: pa.ListArray) -> dict:
    words = TokenizedWords(text)
    output_texts = text.to_pylist()
    merged_spans = merge_span_lists(spans)
    for row, row_spans in enumerate(merged_spans):
        if row_spans:
            first, last = words.offsets[row : row + 2]
            starts = np.append(
                words.starts[first:last] - words.text_offsets[row],
                len(output_texts[row]),
            )
            output_texts[row] = b"".join(
                iter_uncovered_slices(output_texts[row], starts[np.array(row_spans)])
            )
    return {
        "text": pa.array(output_texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": count_covered_positions(merged_spans),
        "removed_spans": pa.array(merged_spans, SPANS_ARROW_TYPE),
    }
