"""Make this package importable in Python workers without installing it on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from grainkeeper.session import new_folder
from grainkeeper.sources.files import create_file

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors via the shared folder, once per SparkContext.

    A package running from an archive is skipped, since ``--py-files`` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{new_folder(spark, 'code')}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
