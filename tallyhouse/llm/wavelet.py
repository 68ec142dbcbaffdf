"""A compressed file format that stores tokens as a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Tokens are assigned codes in descending frequency order. Bit plane 0 holds the most significant bit of every code. Each
subsequent plane holds the next bit, after a stable sort by the previous one. Planes are split into independently
compressed blocks, with a cumulative count of set bits before each block, so rank and select read one block per plane.

File layout: the blocks, plane by plane; a metadata directory of named arrays in NumPy's ``npz`` format; the directory's
length as a little-endian 64-bit integer; ``MAGIC``.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import offsets_of, run_starts

MAGIC = b"THWAVE01"
BLOCK_BITS = 2**16

_FOOTER = struct.Struct("<Q8s")


def serialize(
    tokens: np.ndarray, block_bits: int = BLOCK_BITS, **metadata: np.ndarray
) -> bytes:
    """Serialize a non-empty token sequence, storing the ``metadata`` arrays in the file's metadata directory."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    codes = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    codes[alphabet] = np.arange(len(alphabet))
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    blocks, ones = [], []
    for bits in _planes(codes[tokens], max(len(alphabet) - 1, 1).bit_length()):
        raw_blocks = [
            bits[start : start + block_bits]
            for start in range(0, len(bits), block_bits)
        ]
        blocks += [compress(np.packbits(raw_block)) for raw_block in raw_blocks]
        ones.append(
            offsets_of([np.count_nonzero(raw_block) for raw_block in raw_blocks])
        )
    directory = io.BytesIO()
    np.savez_compressed(
        directory,
        length=len(tokens),
        block_bits=block_bits,
        alphabet=alphabet.astype(tokens.dtype),
        ones=ones,
        block_offsets=offsets_of([len(block) for block in blocks]),
        **metadata,
    )
    return b"".join(
        [
            *blocks,
            directory.getvalue(),
            _FOOTER.pack(directory.getbuffer().nbytes, MAGIC),
        ]
    )


def _planes(codes: np.ndarray, bit_width: int) -> Iterator[np.ndarray]:
    for shift in reversed(range(bit_width)):
        bits = (codes & (1 << shift)) != 0
        yield bits
        if shift:
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])


class BitPlane:
    """A block-compressed bit vector. Queries are batched, and each call reads a block at most once."""

    def __init__(
        self,
        file: pa.NativeFile,
        offsets: np.ndarray,
        ones: np.ndarray,
        length: int,
        block_bits: int,
    ):
        self._file, self._offsets = file, offsets
        self._starts = np.minimum(np.arange(len(ones)) * block_bits, length)
        # Cumulative counts of zeros and ones before each block.
        self._before = self._starts - ones, ones
        self.zeros = int(self._before[0][-1])

    def bits(self) -> np.ndarray:
        """Load and decompress the entire plane with a single read."""
        compressed = self._file.read_at(
            self._offsets[-1] - self._offsets[0], self._offsets[0]
        )
        bounds = pairwise(self._offsets - self._offsets[0])
        return np.concatenate(
            [
                self._expand(block, compressed[start:end])
                for block, (start, end) in enumerate(bounds)
            ]
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position. A position may equal the plane's length."""
        blocks = np.searchsorted(self._starts[:-1], positions, "right") - 1
        return self._before[1][blocks] + self._look_up(
            blocks, positions - self._starts[blocks], offsets_of
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        blocks = np.searchsorted(self._before[bit], ranks, "right") - 1
        local_positions = self._look_up(
            blocks,
            ranks - self._before[bit][blocks],
            lambda bits: np.flatnonzero(bits == bit),
        )
        return self._starts[blocks] + local_positions

    def _look_up(
        self,
        blocks: np.ndarray,
        keys: np.ndarray,
        build_table: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        results = np.empty(len(keys), np.int64)
        order = np.argsort(blocks)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(blocks[order])), len(order)]
        ):
            query_indices = order[start:end]
            block = blocks[order[start]]
            compressed = self._file.read_at(
                self._offsets[block + 1] - self._offsets[block], self._offsets[block]
            )
            results[query_indices] = build_table(self._expand(block, compressed))[
                keys[query_indices]
            ]
        return results

    def _expand(self, block: int, compressed: bytes) -> np.ndarray:
        packed = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        return np.unpackbits(
            packed, count=self._starts[block + 1] - self._starts[block]
        ).view(bool)


class WaveletMatrix:
    """A reader for an open wavelet matrix file that loads only the blocks each query needs."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        directory_size, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, b"")
        )
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        self.directory = dict(
            np.load(
                io.BytesIO(file.read_at(directory_size, footer_offset - directory_size))
            )
        )
        self.length = int(self.directory["length"])
        self._alphabet, offsets = (
            self.directory["alphabet"],
            self.directory["block_offsets"],
        )
        n_blocks = self.directory["ones"].shape[1] - 1
        block_bits = int(self.directory["block_bits"])
        self._planes = [
            BitPlane(
                file,
                offsets[level * n_blocks : (level + 1) * n_blocks + 1],
                ones,
                self.length,
                block_bits,
            )
            for level, ones in enumerate(self.directory["ones"])
        ]

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = unsorted
        return self._alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"positions must lie in [0, {self.length})")
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = plane.rank(
                np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, plane.zeros + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the half-open range ``[start, end)``."""
        lower, upper = self._descend(token, start, self.length if end is None else end)
        return upper - lower

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.length))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Map the token's occurrences in ``[start, end)`` to their contiguous range after the last plane's sort."""
        path = self._path(token)
        bounds = np.array([start, end])
        for plane, bit in path:
            ones = plane.rank(bounds)
            bounds = plane.zeros + ones if bit else bounds - ones
        return (int(bounds[0]), int(bounds[1])) if path else (0, 0)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs for the token's code, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        max_shift = len(self._planes) - 1
        return [
            (plane, code >> (max_shift - level) & 1)
            for code in codes
            for level, plane in enumerate(self._planes)
        ]
