"""Storage for web pages as WARC records in seekable Zstandard bundles, with large payloads deduplicated."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.files import iter_file_batches, create_empty_dir, spread, write_file
from tallyhouse.llm.seekable import Bundle, BundleWriter, RecordLocation
from tallyhouse.llm.tasks import CHUNK_BYTES, BatchIterator, iter_chunks, map_batches
from tallyhouse.llm.warc_records import Page, format_record, parse_records
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import Folder

_INDEX_SCHEMA = "record_id string, file string, frame long, offset long, length long"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_RECORD_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed frame and bundle sizes. Smaller frames give faster seeks; larger ones compress better."""

    frame_bytes: int = 256 * 2**10
    bundle_bytes: int = 64 * 2**20


class WarcArchive:
    """A directory of ``.warc.zst`` bundles and an ``index`` table that maps each record to its bundle and location."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = Folder(spark, path).uri()
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.uri}/index")

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime,
        min_revisit_bytes: int = 1000,
        bundling: BundleConfig = BundleConfig(),
    ) -> WarcArchive:
        """Write one record per ``page_id, url, html`` row to a new directory. The payload is the UTF-8 encoded HTML.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written
        as a response and the others as revisits of it. Null ids sort lowest, and ties go to the greatest URL. Null HTML
        becomes an empty payload. Duplicate rows produce duplicate records. Other columns are ignored.
        """
        write_fn = partial(
            _write_bundles,
            folder=create_empty_dir(pages.sparkSession, path),
            date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            bundling=bundling,
        )
        map_batches(
            _with_revisit_originals(pages, min_revisit_bytes), write_fn, _INDEX_SCHEMA
        ).write.parquet(f"{path}/index")
        return cls(pages.sparkSession, path)

    def records(self) -> DataFrame:
        """Read all records from the bundles, validating payloads against their digests.

        A revisit has a null ``payload`` but keeps the original's size and digest. Its ``refers_to`` is the page id of
        the original response.
        """
        bundles = self.index.where("frame = 0 AND offset = 0").select("file")
        return map_batches(
            spread(bundles), partial(_scan, folder=self.uri), _RECORD_SCHEMA
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the records listed in the ``record_id`` column, reading only the frames that contain them."""
        locations = self.index.join(
            record_ids.select("record_id").distinct(), "record_id"
        )
        locations = locations.repartition("file").sortWithinPartitions("file", "frame")
        return map_batches(
            locations, partial(_read_indexed_records, folder=self.uri), _RECORD_SCHEMA
        )

    def pages(self) -> DataFrame:
        """Reconstruct the ``page_id, url, html`` rows, resolving each revisit to its original response's payload."""
        records = self.records()
        responses = records.where("record_type = 'response'")
        payloads = responses.select(
            F.col("record_id").alias("refers_to_record"), "payload"
        ).distinct()
        revisits = lookup_join(
            records.where("record_type = 'revisit'").drop("payload"),
            payloads,
            "refers_to_record",
        )
        return responses.unionByName(revisits).select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and, for revisits, the ``original`` page it duplicates.

    Payloads are grouped by SHA-256 because the SHA-1 digest stored in the records is vulnerable to collision attacks.
    """
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    groups = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    original = F.when(F.col("original") != F.col("page"), F.col("original"))
    return lookup_join(hashed_pages, originals, "content").select(
        "page", "payload", original.alias("original")
    )


def _write_bundles(
    batches: BatchIterator, folder: str, date: str, bundling: BundleConfig
) -> BatchIterator:
    writer = BundleWriter(bundling.frame_bytes)
    for chunk in iter_chunks(batches, "payload"):
        for row in chunk.to_pylist():
            original = Page(**row["original"]) if row["original"] else None
            writer.add(
                *format_record(Page(**row["page"]), row["payload"], original, date)
            )
            if writer.record_bytes >= bundling.bundle_bytes:
                yield _stored(writer, folder)
                writer = BundleWriter(bundling.frame_bytes)
    if writer.places:
        yield _stored(writer, folder)


def _stored(writer: BundleWriter, folder: str) -> pa.RecordBatch:
    file = write_file(folder, ".warc.zst", writer.finish())
    return pa.RecordBatch.from_pylist(
        [
            {"record_id": id_, "file": file, **location._asdict()}
            for id_, location in writer.places
        ]
    )


def _scan(batches: BatchIterator, folder: str) -> BatchIterator:
    for file, index_rows in iter_file_batches(batches, folder):
        # Bundles containing only duplicate rows can be identical, so they share one file with several index entries.
        for _ in range(len(index_rows)):
            yield from _parsed(Bundle(file).frames())


def _read_indexed_records(batches: BatchIterator, folder: str) -> BatchIterator:
    for file, rows in iter_file_batches(batches, folder):
        bundle = Bundle(file)
        yield from _parsed(
            bundle.read(RecordLocation(**location))
            for location in rows.select(RecordLocation._fields).to_pylist()
        )


def _parsed(contents: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    records, pending_bytes = [], 0
    for content in contents:
        records += parse_records(content)
        pending_bytes += len(content)
        if pending_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_ARROW_SCHEMA)
            records, pending_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_ARROW_SCHEMA)
