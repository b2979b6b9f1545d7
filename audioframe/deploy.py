"""Ship this package to the Python workers of a running session.

Python workers import the operators' row functions by module name, so every
executor needs the package. When it is not installed on the cluster, call
:func:`ship_package` once after the session starts; Spark distributes the
archive to the executors and puts it on their import path.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def package_archive(dest_dir: str) -> str:
    """Zip the ``audioframe`` package into ``dest_dir`` and return the archive path."""
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(dest_dir, "audioframe.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, names in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    z.write(full, os.path.relpath(full, root))
    return out


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the session's executors (once per application)."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    sc.addPyFile(package_archive(tempfile.mkdtemp(prefix="audioframe-pkg-")))
    _shipped.add(sc.applicationId)
