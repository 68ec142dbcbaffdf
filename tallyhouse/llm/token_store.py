"""Storage for a tokenized corpus as wavelet-matrix shards, which serve as both training data and a token index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import wavelet
from tallyhouse.llm.arrays import offsets_of, pack, slice_by_budget, unpack
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.files import iter_file_batches, create_empty_dir, spread, write_file
from tallyhouse.llm.subwords import (
    ENCODED_CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    EncodeFn,
    broadcast_encoder,
    append_eos,
)
from tallyhouse.llm.tasks import BatchIterator, iter_chunks, map_batches
from tallyhouse.llm.wavelet import WaveletMatrix
from tallyhouse.operators.windows import RunningSum, with_window_measures
from tallyhouse.sources.folders import Folder

_POSITIONS_PER_BUCKET = 2**22


class TokenStore:
    """A directory of shard files, each holding whole documents, and a ``manifest`` table that records their order.

    Positions are global token offsets across all documents, in ascending document id order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.uri = Folder(spark, path).uri()
        self.manifest = spark.read.parquet(f"{self.uri}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 2**21,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id`` and write the token ids to a new directory.

        A shard holds at most ``shard_tokens`` tokens, unless it consists of a single longer document. Null and empty
        texts are stored as just the EOS id. Null document ids sort first, and rows with duplicate ids are all kept,
        ordered by text hash. Other columns are ignored.
        """
        spark = docs.sparkSession
        write_fn = partial(
            _write_shards,
            folder=create_empty_dir(spark, path),
            encode=broadcast_encoder(spark, tokenizer_path),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        sorted_docs = select_keyed_texts(docs).orderBy("doc.id", "doc.text_hash")
        shards = map_batches(
            sorted_docs,
            write_fn,
            "part long, number long, file string, n_docs long, n_tokens long",
        )
        shards_with_end = with_window_measures(
            shards, [], ["part", "number"], end=RunningSum("n_tokens")
        )
        manifest = shards_with_end.select(
            "file",
            (F.col("end") - F.col("n_tokens")).alias("start"),
            "n_docs",
            "n_tokens",
        )
        manifest.write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Decode the shards and return ``doc_id, start, n_tokens, ids`` for each document."""
        read_fn = partial(_read_documents, folder=self.uri)
        return map_batches(
            spread(self.manifest),
            read_fn,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` using only rank queries."""
        count_fn = partial(_count_tokens, folder=self.uri, tokens=sorted(set(tokens)))
        shard_counts = map_batches(
            spread(self.manifest), count_fn, "token long, occurrences long"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence, using select queries."""
        find_fn = partial(_find_occurrences, folder=self.uri, token=token)
        return map_batches(
            spread(self.manifest), find_fn, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``. Out-of-range positions are dropped."""
        position = F.col("position")
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        buckets = F.sequence(
            F.floor(start / _POSITIONS_PER_BUCKET), F.floor(end / _POSITIONS_PER_BUCKET)
        )
        requested = positions.select(
            position.cast("long"),
            F.floor(position / _POSITIONS_PER_BUCKET).alias("bucket"),
        )
        joined = requested.distinct().join(
            self.manifest.withColumn("bucket", F.explode(buckets)), "bucket"
        )
        joined = (
            joined.where((start <= position) & (position < end))
            .repartition("start")
            .sortWithinPartitions("file")
        )
        return map_batches(
            joined,
            partial(_read_tokens_at_positions, folder=self.uri),
            "position long, token long",
        )


def _write_shards(
    batches: BatchIterator,
    folder: str,
    encode: EncodeFn,
    end_id: int,
    shard_tokens: int,
) -> BatchIterator:
    for shard_index, shard in enumerate(
        _iter_shard_batches(batches, encode, shard_tokens)
    ):
        tokens, offsets = append_eos(*unpack(shard["ids"], TOKEN_ID_DTYPE), end_id)
        content = wavelet.serialize(
            tokens,
            doc_ids=shard["doc_id"].fill_null(0).to_numpy(),
            doc_id_is_null=shard["doc_id"].is_null().to_numpy(zero_copy_only=False),
            doc_lengths=np.diff(offsets),
        )
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "number": [shard_index],
                "file": [write_file(folder, ".wavelet", content)],
                "n_docs": [len(shard)],
                "n_tokens": [len(tokens)],
            }
        )


def _iter_shard_batches(
    batches: BatchIterator, encode: EncodeFn, shard_tokens: int
) -> BatchIterator:
    """Tokenize the documents and yield one batch per shard."""
    remainder: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, chunk_bytes=ENCODED_CHUNK_BYTES):
        encoded = pa.record_batch(
            {"doc_id": chunk["doc"].field("id"), "ids": encode(chunk["text"])}
        )
        pending = pa.concat_batches([*remainder, encoded])
        *full_slices, last_slice = slice_by_budget(
            np.diff(unpack(pending["ids"], TOKEN_ID_DTYPE)[1]) + 1, shard_tokens
        )
        yield from (pending[row_slice] for row_slice in full_slices)
        remainder = [pending[last_slice]]
    yield from remainder


def _open_shards(
    batches: BatchIterator, folder: str
) -> Iterator[tuple[WaveletMatrix, int]]:
    """Yield each shard listed in the manifest batches with its global start position."""
    for file, rows in iter_file_batches(batches, folder):
        shard = WaveletMatrix(file)
        yield from ((shard, start) for start in rows["start"].to_pylist())


def _read_document_table(shard: WaveletMatrix) -> tuple[pa.Array, np.ndarray]:
    metadata = shard.directory
    return pa.array(metadata["doc_ids"], mask=metadata["doc_id_is_null"]), offsets_of(
        metadata["doc_lengths"]
    )


def _read_documents(batches: BatchIterator, folder: str) -> BatchIterator:
    for shard, start in _open_shards(batches, folder):
        doc_ids, offsets = _read_document_table(shard)
        starts = start + offsets[:-1]
        ids = pack(shard.tokens(), offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )


def _count_tokens(
    batches: BatchIterator, folder: str, tokens: list[int]
) -> BatchIterator:
    for shard, _ in _open_shards(batches, folder):
        counts = np.array([shard.count(token) for token in tokens], np.int64)
        yield pa.record_batch(
            {"token": np.array(tokens, np.int64), "occurrences": counts}
        )


def _find_occurrences(batches: BatchIterator, folder: str, token: int) -> BatchIterator:
    for shard, start in _open_shards(batches, folder):
        (doc_ids, offsets), positions = _read_document_table(shard), shard.occurrences(
            token
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield pa.record_batch(
            {
                "position": start + positions,
                "doc_id": doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }
        )


def _read_tokens_at_positions(batches: BatchIterator, folder: str) -> BatchIterator:
    for file, rows in iter_file_batches(batches, folder):
        tokens = WaveletMatrix(file).access(
            rows["position"].to_numpy() - rows["start"].to_numpy()
        )
        yield pa.record_batch(
            {"position": rows["position"], "token": tokens.astype(np.int64)}
        )
