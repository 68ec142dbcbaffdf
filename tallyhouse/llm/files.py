"""Binary file I/O from within tasks, on any file system that Arrow supports.

Files are content-addressed, so task retries are idempotent. Readers never list a directory: they use a Parquet
manifest, which Spark commits only from successful task attempts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.tasks import BatchIterator
from tallyhouse.sources.folders import Folder

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILES_PER_TASK = 8


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def write_file(folder: str, suffix: str, content: bytes) -> str:
    """Write ``content`` and return the file name. Readers never see a partially written file."""
    fs, path = _resolve_filesystem(folder)
    name = hashlib.sha256(content).hexdigest()[:32] + suffix
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


def spread(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest (one row per file) by file count. Spark would otherwise size tasks by its tiny rows."""
    n_files = manifest.count()
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(
        max(1, min(n_files, 2 * parallelism), n_files // _FILES_PER_TASK)
    )


def iter_file_batches(
    batches: BatchIterator, folder: str
) -> Iterator[tuple[pa.NativeFile, pa.RecordBatch]]:
    """Yield the open file and the batch slice for each run of consecutive rows with the same ``file``."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        ):
            with open_file(folder, batch["file"][start].as_py()) as file:
                yield file, batch[start:end]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
