"""Make this package importable in Spark's Python workers, and bound what they are handed at once."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from eventide.session import bound_batches

PACKAGE = Path(__file__).resolve().parents[1]
_served: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Hand the package's source to all executors of this application, present and future, once.

    Spark serves the archive from the process that runs this, as with ``--py-files``; it is removed when that ends.
    """
    bound_batches(spark)
    context = spark.sparkContext
    if context.applicationId in _served:
        return
    folder = tempfile.mkdtemp(prefix="package-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    archive = f"{folder}/{PACKAGE.name}_source.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(PACKAGE.parent))
    context.addPyFile(archive)
    _served.add(context.applicationId)
