"""Distribution of this package to the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.sources.folders import TempFolder
from tallyhouse.sources.scratch import shared_folder

_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the workers once per application, so they do not need it installed."""
    with _ship_lock:
        _add_package_zip(spark.sparkContext)


@cache
def _add_package_zip(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TempFolder(shared_folder(SparkSession.active()), "code")
    context.addPyFile(folder.write("tallyhouse-code.zip", buffer.getvalue()))
