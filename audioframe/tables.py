"""Named input tables and the shared working folder of a run.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs take the folder as an argument and read only the columns they use, so
Parquet column pruning and filter pushdown apply at the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

AUDIO_FILES = "audio_files"
DOWNLOADS = "downloads"
URL_MANIFESTS = "url_manifests"
RECOGNIZER_REPLIES = "recognizer_replies"
INTAKE_REPLIES = "intake_replies"
FILE_TRANSCRIPTS_SAVED = "file_transcripts_saved"
REMOTE_TRANSCRIPTS_SAVED = "remote_transcripts_saved"

# Session setting naming a shared folder for archived media; optional.
ARCHIVE_DIR_CONF = "spark.audioframe.archiveDir"
# Session setting naming a shared folder for job outputs such as CSV folders; optional.
OUTPUT_DIR_CONF = "spark.audioframe.outputDir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The same folder is registered as the SparkContext checkpoint folder, so
    ``DataFrame.checkpoint()`` writes reliable checkpoints there. When the
    setting is absent and Spark runs in local mode, a fresh temporary folder is
    created and used; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured is None:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="audioframe-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def archive_dir(spark: SparkSession) -> str:
    """Folder for archived remote media: the session setting, else under the shared folder."""
    d = spark.conf.get(ARCHIVE_DIR_CONF, None)
    return d if d else _join(shared_dir(spark), "media-archive")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder path that does not exist yet, for one job's output."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or _join(shared_dir(spark), "outputs")
    return _join(base, f"{label}-{uuid.uuid4().hex}")


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def local_path(path: str) -> str | None:
    """The local filesystem path of a plain or ``file:`` path, else None."""
    if path.startswith("file://"):
        return path[len("file://"):] or "/"
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
