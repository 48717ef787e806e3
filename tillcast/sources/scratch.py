"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    A cluster must name a shared folder in that setting. Only a local session may leave it unset, and then gets a
    temporary folder that is removed when the program ends.
    """
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_folder(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_folder(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch storage for reuse with column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, prefix)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
