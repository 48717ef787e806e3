"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.has(""):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path(self.path))
        )

    def write_json(self, name: str, value: object) -> None:
        stream = self._file_system.create(self._hadoop_path(self / name), False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str):
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new Parquet folder.

    Dictionary encoding is limited to string columns: on feature columns it doubles the write cost to save about 10%.
    Tables with mostly double or float columns use Zstandard, since Snappy barely compresses those types.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    options["parquet.enable.dictionary"] = "false"
    if 2 * sum(data_type in ("double", "float") for _, data_type in df.dtypes) > len(
        df.columns
    ):
        options["compression"] = "zstd"
    df.write.options(**options).parquet(path, partitionBy=list(partition_by))
