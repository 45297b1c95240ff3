"""Session helpers: making this package importable by Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession | None = None) -> None:
    """Add this package to the session's Python path on every executor.

    Arrow UDFs and ``mapInArrow`` functions of this package are pickled by
    reference, so workers must import it. The package is zipped once per
    Spark application and shipped with ``addPyFile``; deployments that
    already install it (``--py-files`` or an image) lose nothing by this.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="spillway-py-")
    archive = os.path.join(folder, "spillway.zip")
    root = _package_dir()
    base = os.path.dirname(root)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
