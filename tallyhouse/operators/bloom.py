"""A blocked Bloom filter (Putze et al., 2007) for pre-filtering a large table before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4

# The filter consists of whole pages, built in parallel, so small key sets get a very low false positive rate.
_PAGE_WORDS = 1024

# The filter is sent to every task, so it is capped at 32 MiB. More keys add false positives, never false negatives.
_MAX_WORDS = 2**22


def might_be_in(build_df: DataFrame, keys: Sequence[str], key_count: int) -> Column:
    """Test whether ``keys`` may be in ``build_df``. Sized for ``key_count`` keys at up to 0.5% false positives."""
    word_count = min(
        (key_count // _KEYS_PER_WORD // _PAGE_WORDS + 1) * _PAGE_WORDS, _MAX_WORDS
    )
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod({hash_sql} >> 24, {word_count})")
    bit_mask = F.expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    zero_words = build_df.sparkSession.range(word_count).select("id", F.lit(0))
    words = (
        build_df.select(word_index.alias("word"), bit_mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits"))
    )
    pages = (
        words.toDF("word", "bits")
        .groupBy(F.expr(f"word DIV {_PAGE_WORDS}"))
        .agg(_collect_sorted_bits("word"))
    )
    bitset = pages.toDF("page", "bits").agg(F.flatten(_collect_sorted_bits("page")))
    return (
        F.get(bitset.scalar(), word_index.cast("int")).bitwiseAND(bit_mask) == bit_mask
    )


def might_match(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Apply ``might_be_in`` with keys cast to the types in ``probe_df``. ``build_df`` should be cheap to count."""
    cast_keys = build_df.select(
        *(F.col(key).cast(probe_df.schema[key].dataType) for key in keys)
    )
    return might_be_in(cast_keys, keys, build_df.count())


def _collect_sorted_bits(order_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, "bits")))["bits"]
