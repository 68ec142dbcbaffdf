"""Encoding and phrase search for one positional inverted index segment, covering a few megabytes of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    offsets_of,
    row_indices,
    pack,
    concat_ranges,
    slice_by_budget,
    unpack,
)
from tallyhouse.llm.words import NOT_ALPHANUMERIC, TokenizedWords

_STORAGE_DTYPE = np.dtype("<u4")
_POSITION_BITS = 32
_MAX_BATCH_CANDIDATES = 2**19


def tokenize_for_index(texts: pa.BinaryArray) -> TokenizedWords:
    """Split texts into runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return TokenizedWords(texts, NOT_ALPHANUMERIC, lower=True)


def encode_segment(words: TokenizedWords) -> dict[str, bytes]:
    """Encode the concatenated ``terms``, their ``lengths`` and ``frequencies``, and delta-encoded postings (``gaps``).

    A posting is a word's position within the segment. Deltas wrap around between consecutive posting lists.
    """
    postings = np.sort(
        words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words))
    ).astype(_STORAGE_DTYPE)
    terms, term_offsets = unpack(words.vocabulary)
    return {
        "terms": terms.tobytes(),
        "lengths": _byte_shuffle(np.diff(term_offsets)),
        "frequencies": _byte_shuffle(np.bincount(words.ids)),
        "gaps": _byte_shuffle(np.diff(postings, prepend=_STORAGE_DTYPE.type(0))),
    }


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group bytes by significance, least significant first, so that small integers compress well."""
    return (
        values.astype(_STORAGE_DTYPE)
        .view(np.uint8)
        .reshape(-1, _STORAGE_DTYPE.itemsize)
        .T.tobytes()
    )


def _byte_unshuffle(data: bytes) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(_STORAGE_DTYPE.itemsize, -1)
        .T.ravel()
        .view(_STORAGE_DTYPE)
    )


class Segment:
    """Searchable posting lists decoded from the output of ``encode_segment``."""

    def __init__(self, terms: bytes, lengths: bytes, frequencies: bytes, gaps: bytes):
        self.terms = pack(
            np.frombuffer(terms, np.uint8), offsets_of(_byte_unshuffle(lengths))
        )
        self._frequencies = _byte_unshuffle(frequencies).astype(np.int64)
        self._list_starts = offsets_of(self._frequencies)
        self._postings = (
            _byte_unshuffle(gaps).cumsum(dtype=_STORAGE_DTYPE).astype(np.int64)
        )
        # Combine all posting lists into one sorted array so a single binary search can look up many terms.
        keys = row_indices(self._frequencies) << _POSITION_BITS | self._postings
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield matches as rows ``phrase, start, end``, given equal-length phrases as a matrix of ``terms`` indices.

        A match has the phrase's words in order, with at most ``slop`` intervening words, and contains no shorter
        match. Candidates come from the posting list of each phrase's rarest term, and are intersected with the other
        lists, shortest first, each shifted by its term's offset.
        """
        by_rarity = self._frequencies[phrases].argsort(axis=1, kind="stable")
        rarest = np.take_along_axis(phrases, by_rarity[:, :1], axis=1).ravel()
        counts = self._frequencies[rarest]
        for batch in slice_by_budget(counts, _MAX_BATCH_CANDIDATES):
            phrase_ids = batch.start + row_indices(counts[batch])
            start = (
                self._postings[
                    concat_ranges(self._list_starts[rarest[batch]], counts[batch])
                ]
                - by_rarity[phrase_ids, 0]
            )
            for offsets in by_rarity.T[1:]:
                expected = start + offsets[phrase_ids]
                within_slop = (
                    self._at_or_after(
                        phrases[phrase_ids, offsets[phrase_ids]], expected - slop
                    )
                    <= expected + slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            if slop:
                anchors = by_rarity[phrase_ids, 0]
                yield self._tightened(
                    phrases, phrase_ids, anchors, start + anchors, slop
                )
            else:
                yield np.stack([phrase_ids, start, start + phrases.shape[1]])

    def _tightened(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        anchors: np.ndarray,
        positions: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Find minimal spans by scanning backward, forward and backward. Any anchor in a span gives the same result."""
        terms = phrases[phrase_ids]
        length = phrases.shape[1]
        last = first = self._walk_back(terms, anchors, positions)
        for column in terms.T[1:]:
            last = self._at_or_after(column, last + 1)
        start = self._walk_back(terms, length - 1, last)
        is_match = (
            (first >= 0) & (last < len(self._postings)) & (last - start < length + slop)
        )
        return np.stack([phrase_ids, start, last + 1])[:, is_match]

    def _walk_back(
        self, terms: np.ndarray, offsets: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        for offset in reversed(range(terms.shape[1] - 1)):
            positions = np.where(
                offset < offsets, self._before(terms[:, offset], positions), positions
            )
        return positions

    def _at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after the given position, or an out-of-range sentinel."""
        base = terms << _POSITION_BITS
        return np.minimum(
            self._keys[self._keys.searchsorted(base + positions.clip(0))] - base, 2**31
        )

    def _before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last posting before the given position, or -1 if there is none."""
        base = terms << _POSITION_BITS
        return np.maximum(
            self._keys[self._keys.searchsorted(base + positions) - 1] - base, -1
        )
