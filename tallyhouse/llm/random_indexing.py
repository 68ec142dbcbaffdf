"""Random-indexing word vectors (Kanerva et al., 2000), pooled into document features.

Each word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors across
the corpus. Word shapes, such as uppercase letters followed by two exclamation marks, are embedded the same way to
cover out-of-vocabulary words. Words and shapes are hashed to rows, so the table size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import row_indices, run_starts, mix64
from tallyhouse.llm.documents import text_bytes
from tallyhouse.llm.fitting import tree_sum
from tallyhouse.llm.tasks import BatchIterator, iter_chunks
from tallyhouse.llm.words import TokenizedWords, hash_values

_MAX_BATCH_WORDS = 2**13

# Map each byte to its word-shape class: uppercase, lowercase, digit or non-ASCII. Other bytes map to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"AZ", b"az", b"09", b"\x80\xff"):
    _BYTE_SHAPES[_first : _last + 1] = _first


@dataclass(frozen=True)
class WordSpace:
    """Layout of the vector table, which holds ``(word_rows + shape_rows) * dimensions`` values."""

    dimensions: int = 32
    nonzeros: int = 4
    word_rows: int = 2**16
    shape_rows: int = 2**12
    seed: int = 0

    @property
    def shape(self) -> tuple[int, int]:
        return self.word_rows + self.shape_rows, self.dimensions

    def index_axes(self) -> np.ndarray:
        """Return the nonzero axes of each row's index vector. Their values alternate between +1 and -1."""
        return (
            np.random.default_rng(self.seed)
            .random(self.shape, np.float32)
            .argsort(axis=1)[:, : self.nonzeros]
            .T
        )

    def rows_of(self, words: TokenizedWords) -> np.ndarray:
        """Return two table row indices per word in the chunk: one for the word and one for its shape."""
        word_buckets = (
            hash_values(words.vocabulary.to_numpy(zero_copy_only=False))
            % self.word_rows
        )[words.ids]
        data = np.frombuffer(words.data, np.uint8)
        first = words.starts
        last = words.starts + words.lengths - 1
        shapes = np.zeros(len(words), np.uint64)
        for position in (
            first,
            np.minimum(first + 1, last),
            np.maximum(last - 1, first),
            last,
        ):
            shapes = shapes << 8 | _BYTE_SHAPES[data[position]]
        return np.stack(
            [word_buckets, self.word_rows + mix64(shapes) % self.shape_rows], axis=1
        ).astype(np.int32)


@dataclass(frozen=True)
class WordVectors:
    """Table of unit context vectors, each summed with its index vector to distinguish words with similar contexts."""

    space: WordSpace
    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, space: WordSpace = WordSpace()) -> WordVectors:
        """Accumulate context vectors for all words in a single pass over the corpus."""
        texts = docs.select(text_bytes().alias("text"))
        contexts = tree_sum(
            texts, partial(_sum_context_vectors, space=space), np.prod(space.shape)
        ).reshape(space.shape)
        table = contexts / np.maximum(
            np.linalg.norm(contexts, axis=1, keepdims=True), 1
        )
        for i, axes in enumerate(space.index_axes()):
            table[np.arange(len(table)), axes] += (-1) ** i / space.nonzeros**0.5
        return cls(space, table.astype(np.float32))

    @property
    def width(self) -> int:
        """The number of features returned by ``pool``."""
        return 2 * (self.space.dimensions + 2) + 1

    def pool(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return one feature row per text, with all zeros for texts that have no words.

        Words and shapes each contribute the mean vector, its squared norm and the mean dot product of adjacent
        vectors; the latter two increase with repetition. The final feature is ``log1p`` of the word count.
        """
        words = TokenizedWords(texts)
        sums = np.zeros((len(texts), 2, self.space.dimensions))
        products = np.zeros((len(texts), 2))
        for rows, vector_sums, product_sums in self._partial_sums(words):
            sums[rows] += vector_sums
            products[rows] += product_sums
        counts = np.maximum(words.counts, 1)[:, None]
        means = sums / counts[:, None]
        features = [
            means.reshape(len(texts), -1),
            (means**2).sum(axis=2),
            products / counts,
            np.log1p(words.counts),
        ]
        return np.column_stack(features).astype(np.float32)

    def _partial_sums(
        self, words: TokenizedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        rows = self.space.rows_of(words)
        doc_indices = row_indices(words.counts)
        has_previous = ~run_starts(doc_indices)
        previous = np.roll(rows, 1, axis=0)
        for start in range(0, len(words), _MAX_BATCH_WORDS):
            batch = slice(start, start + _MAX_BATCH_WORDS)
            vectors, doc_starts = self.table.take(rows[batch], axis=0), np.flatnonzero(
                run_starts(doc_indices[batch])
            )
            products = np.einsum(
                "wsd,wsd->ws", vectors, self.table.take(previous[batch], axis=0)
            )
            products *= has_previous[batch, None]
            sums = [
                doc_vectors.sum(axis=0)
                for doc_vectors in np.split(vectors, doc_starts[1:])
            ]
            yield doc_indices[batch][doc_starts], np.array(sums), np.add.reduceat(
                products, doc_starts
            )


def _sum_context_vectors(batches: BatchIterator, space: WordSpace) -> np.ndarray:
    total = np.zeros(np.prod(space.shape), np.int64)
    index_axes = space.index_axes().astype(np.int32, order="C")
    for chunk in iter_chunks(batches):
        words = TokenizedWords(chunk["text"])
        rows = space.rows_of(words)
        adjacent = np.flatnonzero(~run_starts(row_indices(words.counts)))
        left = rows[adjacent - 1].ravel()
        right = rows[adjacent].ravel()
        for target, neighbour in ((left, right), (right, left)):
            for i, axes in enumerate(index_axes):
                np.add.at(total, target * space.dimensions + axes[neighbour], (-1) ** i)
    return total
