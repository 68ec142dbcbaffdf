"""Vectorized word tokenization of a batch of texts, operating on UTF-8 bytes to avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import offsets_of, pack, unpack

# Word separator bytes. Both sets are ASCII, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedWords:
    """Texts split into words on ``separators``. ``lower`` lowercases ASCII only. Null texts have no words.

    Words are indexed across the whole batch: those of text ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``.
    ``starts`` and ``text_offsets`` are byte offsets into ``data``, the concatenated texts.
    """

    def __init__(
        self, texts: pa.BinaryArray, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self.text_offsets = unpack(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        self._separators = separators
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(
            self.data.translate(None, self._separators), np.uint8
        )
        return pack(word_bytes, offsets_of(self.lengths))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values().dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in the ``vocabulary``."""
        return self._encoded.indices.to_numpy()


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
