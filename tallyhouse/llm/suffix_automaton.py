"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

_ROOT, _NOWHERE = 0, -1

# Words are never empty, so a match cannot span this separator.
_SEPARATOR = b""


class SuffixAutomaton:
    """Index all contiguous word sequences in ``(doc_id, words)`` passages, using fewer than two states per word."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [_NOWHERE]
        self._length = [0]
        self._first_doc = [0]
        last = _ROOT
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            last = self._extend(last, doc_id, [*words, _SEPARATOR])

    def _extend(self, last: int, doc_id: int, words: Sequence[bytes]) -> int:
        edges = self._edges
        link = self._link
        length = self._length
        first_doc = self._first_doc
        for word in words:
            state, last = last, len(edges)
            edges.append({})
            link.append(_ROOT)
            length.append(length[state] + 1)
            first_doc.append(doc_id)
            while state != _NOWHERE and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state != _NOWHERE:
                target = edges[state][word]
                link[last] = (
                    target
                    if length[target] == length[state] + 1
                    else self._split(state, word, target)
                )
        return last

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Clone ``target`` to give its shorter substrings, which have just occurred again, a separate state."""
        clone = len(self._edges)
        self._edges.append(self._edges[target].copy())
        self._link.append(self._link[target])
        self._length.append(self._length[state] + 1)
        self._first_doc.append(self._first_doc[target])
        self._link[target] = clone
        while state != _NOWHERE and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def matching_statistics(
        self, words: Sequence[bytes], before_doc_id: int
    ) -> list[int]:
        """Return the longest match length ending at each word, against documents with ids below ``before_doc_id``."""
        edges = self._edges
        link = self._link
        length = self._length
        first_doc = self._first_doc
        state, match_length, match_lengths = _ROOT, 0, []
        for word in words:
            while True:
                target = edges[state].get(word)
                if target is not None and first_doc[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if state == _ROOT:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
        return match_lengths

    def maximal_matches(
        self, words: Sequence[bytes], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return half-open matching spans of at least ``min_words`` that cannot be extended in either direction."""
        lengths = self.matching_statistics(words, before_doc_id)
        return [
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), start=1
            )
            if length >= min_words and next_length <= length
        ]
