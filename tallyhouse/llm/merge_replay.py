"""Vectorised byte-pair encoding that replays merges in rank order over a batch of words.

All words share one doubly linked list of tokens. An inverted index maps each merge to the positions of its pair.
The lowest-ranked merge is applied at all of its positions at once, and only the adjacent pairs are reindexed.
The result is equivalent to repeatedly merging each word's lowest-ranked pair, choosing the leftmost on a tie.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import offsets_of, pack, concat_ranges, run_starts
from tallyhouse.llm.subwords import TOKEN_ID_DTYPE


class MergeTable:
    """Merge rules from a rank file: two tokens merge if their concatenation is a token, at that token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [code for code in range(256) if bytes([code]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self.ranks = ranks
        # Sentinel id that no token uses. It separates words and, as a rank, marks a pair that cannot merge.
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([code])] for code in range(256)])
        merges = [
            (self._key(ranks[token[:split]], ranks[token[split:]]), rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (self._key(self.none, self.none), self.none)]
        ).T.copy()

    def _key(self, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * (self.none + 1) + right

    def rank_of(self, left: int | np.ndarray, right: int | np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], self.none)

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each word. Words in the vocabulary are encoded as a single token."""
        encoded = iter(
            _MergeReplay(self, [word for word in words if word not in self.ranks]).run()
        )
        width = TOKEN_ID_DTYPE.itemsize
        return [
            (
                self.ranks[word].to_bytes(width, "little")
                if word in self.ranks
                else next(encoded)
            )
            for word in words
        ]


class _MergeReplay:
    def __init__(self, table: MergeTable, words: Sequence[bytes]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._table = table
        self._gaps = offsets_of(lengths + 1)
        self._tokens = np.full(self._gaps[-1] + 1, table.none)
        self._tokens[concat_ranges(self._gaps[:-1] + 1, lengths)] = table.byte_ids[
            np.frombuffer(b"".join(words), np.uint8)
        ]
        positions = np.arange(len(self._tokens))
        self._previous = positions - 1
        self._next = positions + 1
        # Merge rank of each token with its successor. Index entries with a different rank are stale.
        self._ranks = np.append(
            table.rank_of(self._tokens[:-1], self._tokens[1:]), table.none
        )
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._enter(positions)

    def run(self) -> list[bytes]:
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._ranks[positions] == rank])
            if len(positions):
                self._merge(rank, positions[run_starts(positions)])
        remaining = np.flatnonzero(self._tokens != self._table.none)
        return pack(
            self._tokens[remaining].astype(TOKEN_ID_DTYPE),
            remaining.searchsorted(self._gaps),
        ).to_pylist()

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions."""
        positions = positions[self._ranks[positions] != self._table.none]
        positions = positions[self._ranks[positions].argsort()]
        ranks = self._ranks[positions]
        starts = np.flatnonzero(run_starts(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._due, rank)
            self._index[rank].append(positions[start:end])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        # In a chain of overlapping pairs, such as "aaaa", merge every other pair.
        indices = np.arange(len(positions))
        chain_starts = np.maximum.accumulate(
            np.where(self._previous[positions] == positions[indices - 1], 0, indices)
        )
        starts = positions[(indices - chain_starts) % 2 == 0]
        left = self._previous[starts]
        right = self._next[self._next[starts]]
        is_adjacent = np.append(False, right[:-1] == starts[1:])
        left[is_adjacent] = self._previous[left[is_adjacent]]
        left_ranks = self._table.rank_of(
            np.where(is_adjacent, rank, self._tokens[left]), rank
        )
        right_ranks = self._table.rank_of(rank, self._tokens[right])
        if min(left_ranks.min(), right_ranks.min()) < rank:
            # A merge creates a lower-ranked pair, which takes priority over the word's other merges at this rank.
            leftmost = run_starts(self._gaps.searchsorted(starts))
            starts, left, right, left_ranks, right_ranks = np.stack(
                [starts, left, right, left_ranks, right_ranks]
            )[:, leftmost]
            self._enter(positions)
        removed = self._next[starts]
        self._tokens[removed] = self._ranks[removed] = self._table.none
        self._tokens[starts], self._next[starts], self._previous[right] = (
            rank,
            right,
            starts,
        )
        self._ranks[starts] = right_ranks
        self._ranks[left] = left_ranks
        self._enter(np.concatenate([left, starts]))
