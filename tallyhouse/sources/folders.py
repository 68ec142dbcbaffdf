"""Folder operations built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder."""
        self._files.create(self._location.suffix(f"/{name}")).close()

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to this folder and return its URI."""
        with closing(self._files.create(self._location.suffix(f"/{name}"))) as stream:
            stream.write(content)
        return f"{self.uri()}/{name}"

    def read(self, name: str) -> bytes:
        """Read the contents of a small file in this folder."""
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes())

    def settle(self, setting: str, default: int) -> int:
        """Return a setting's stored value, persisting ``default`` as a marker file if it is not set yet."""
        prefix = f"_{setting}-"
        for name in self.names():
            if name.startswith(prefix):
                return int(name.removeprefix(prefix))
        self.mark(f"{prefix}{default}")
        return default

    def move_data_files(self, target: Folder) -> None:
        """Move everything except marker and hidden files to ``target``, which must be on the same file system."""
        target.create()
        for name in (name for name in self.names() if not name.startswith(("_", "."))):
            if not self._files.rename(
                self._location.suffix(f"/{name}"), target._location.suffix(f"/{name}")
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )


class TempFolder(Folder):
    """A folder with a unique random name. Only these folders support deletion, as they hold no pre-existing data."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
