"""Byte-level BPE encoding and decoding from a rank file in tiktoken's format.

Each task reads its partition in large chunks, deduplicates each chunk to the words that are not yet cached, and
applies the merges to those in one batch. No shuffle is needed, because a word's token ids depend only on the word.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_binary_values, offsets_of, pack, unpack
from tallyhouse.llm.documents import text_bytes
from tallyhouse.llm.merge_replay import MergeTable
from tallyhouse.llm.subwords import ENCODED_CHUNK_BYTES, TOKEN_ID_DTYPE, EncodingCache
from tallyhouse.llm.tasks import with_computed_columns

# GPT-2's pre-tokenization pattern. Merges never cross the word boundaries it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def with_bpe_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add the token ``ids``, packed as little-endian unsigned 32-bit integers, and their count ``n_tokens``.

    Special tokens are encoded as ordinary text. Null and empty texts produce no ids. Invalid UTF-8 bytes are treated
    as punctuation, so decoding always restores the original bytes.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(text: pa.BinaryArray) -> dict:
        ids = _get_worker_encoder(ranks.value).encode(text)
        return {"ids": ids, "n_tokens": np.diff(unpack(ids, TOKEN_ID_DTYPE)[1])}

    return with_computed_columns(
        docs,
        encode,
        "ids binary, n_tokens long",
        ENCODED_CHUNK_BYTES,
        text=text_bytes(),
    )


def with_decoded_bytes(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column. Null ids produce no bytes; an unknown id fails the job."""
    ranks = df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def decode(ids: pa.BinaryArray) -> dict:
        vocabulary, (values, offsets) = _get_worker_vocabulary(ranks.value), unpack(
            ids, TOKEN_ID_DTYPE
        )
        tokens = vocabulary.take(np.minimum(values, len(vocabulary) - 1))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return {"decoded": concat_binary_values(tokens, offsets)}

    return with_computed_columns(df, decode, "decoded binary", ids=F.col("ids"))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


class BpeEncoder:
    """Encodes chunks of texts, caching the results across chunks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merges = MergeTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = EncodingCache(self._encode_stretches)

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return self._cache.encode(*_split_at_spaces(texts))

    def _encode_stretches(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        segment_words = [
            self._split(segment.decode(errors="surrogateescape"))
            for segment in segments.to_pylist()
        ]
        words = [
            word.encode(errors="surrogateescape")
            for word in chain.from_iterable(segment_words)
        ]
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()
        ids = pa.array(
            self._merges.encode(dict_encoded.dictionary.to_pylist()), pa.binary()
        )
        return concat_binary_values(
            ids.take(dict_encoded.indices), offsets_of(list(map(len, segment_words)))
        )


def _split_at_spaces(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, so most segments can skip the regex.

    A match of ``SPLIT_PATTERN`` always starts at such a space, and no earlier match depends on what follows it.
    """
    data, offsets = unpack(texts)
    is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    is_boundary = np.append(
        (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), boundaries.searchsorted(offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(content: bytes) -> BpeEncoder:
    return BpeEncoder(parse_ranks(content))


@lru_cache(maxsize=1)
def _get_worker_vocabulary(content: bytes) -> pa.BinaryArray:
    """Return the token bytes indexed by id, with nulls for unused ids and one trailing null."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())
