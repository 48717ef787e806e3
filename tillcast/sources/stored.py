"""Versioned outputs with atomic overwrite, append and upsert on plain files.

Every write goes to a new numbered folder, such as ``000002-changes-batch-1``, and is committed only once its marker
file exists. Readers therefore never see a partial write, and a failed run leaves the previous output intact. A write
whose label is already committed is skipped, which makes reruns idempotent. Nothing is ever deleted: folders before the
latest ``full`` version are no longer read and can be left to a retention policy. Concurrent writers to the same output
are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.operators.columns import extend, project
from tillcast.operators.ranking import get_latest_per_key
from tillcast.sources.files import Folder, write_parquet

FULL, CHANGES = "full", "changes"

# A keyed table is compacted into a full version once a reader would have to merge this many versions.
COMPACT_AFTER = 16

_COMMIT_MARKER = "_COMPLETE"
_METADATA_FILE = "_table.json"
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{CHANGES})(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    label: str | None = None

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )


class VersionedFolder:
    """Manages the numbered versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _started(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        return sorted(Version(int(match[1]), match[2], match[3]) for match in matches)

    def _is_complete(self, version: Version) -> bool:
        return self.folder.has(f"{version.name}/{_COMMIT_MARKER}")

    def current(self) -> list[Version]:
        """Return the latest committed full version and the changes committed after it, oldest first."""
        versions = []
        for version in filter(self._is_complete, reversed(self._started())):
            versions.insert(0, version)
            if version.kind == FULL:
                break
        return versions

    def exists(self) -> bool:
        return any(map(self._is_complete, reversed(self._started())))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            version.label == label and self._is_complete(version)
            for version in self._started()
        )

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [
            version.label
            for version in self._started()
            if version.label and self._is_complete(version)
        ]

    def newest_path(self) -> str:
        return self.folder / self._required()[-1].name

    def _required(self) -> list[Version]:
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return versions

    @contextmanager
    def new_version(
        self, kind: str = FULL, label: str | None = None
    ) -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an error."""
        version = Version(
            max((existing.number for existing in self._started()), default=0) + 1,
            kind,
            label,
        )
        yield version
        self.folder.write_json(f"{version.name}/{_COMMIT_MARKER}", version.number)


class StoredTable(VersionedFolder):
    """A versioned Parquet table that supports overwrite and append."""

    def replace(
        self, df: DataFrame, *, partition_by: Sequence[str] = (), notes: object = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and optional JSON ``notes``, and return the stored data."""
        version = self._write(df, FULL, None, partition_by, notes)
        return self._scan([version], df.schema)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless a write with this label is already committed."""
        if not self.has(label):
            self._write(df, CHANGES, label)

    def read(self) -> DataFrame:
        return self._scan(self._required())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).filter("false")
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows added by the write with this label."""
        return self._scan(
            [version for version in self._required() if version.label == label]
        )

    def notes(self):
        return self._description(self._required()[0])["notes"]

    def _description(self, version: Version) -> dict:
        return self.folder.read_json(f"{version.name}/{_METADATA_FILE}")

    def _scan(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(
            self._description(versions[-1])["schema"]
        )
        df = self.spark.read.schema(schema).parquet(
            *(self.folder / version.name for version in versions)
        )
        return df if df.columns == schema.names else project(df, schema.names)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
        notes: object = None,
    ) -> Version:
        with self.new_version(kind, label) as version:
            write_parquet(df, self.folder / version.name, partition_by)
            metadata = {"schema": df.schema.jsonValue(), "notes": notes}
            self.folder.write_json(f"{version.name}/{_METADATA_FILE}", metadata)
        return version


class KeyedTable(StoredTable):
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        """Upsert rows, which must be unique by key, unless a write with this label is already committed."""
        if self.has(label):
            return
        versions = self.current()
        if len(versions) >= COMPACT_AFTER:
            updates_df = self._merge(self.read(), updates_df)
            versions = []
        self._write(
            extend(updates_df, _version=str(len(versions))),
            CHANGES if versions else FULL,
            label,
        )

    def read(self) -> DataFrame:
        versions = self._required()
        df = self._scan(versions)
        if len(versions) == 1:
            return df.drop("_version")
        return project(get_latest_per_key(df, self.key, "_version"), df.columns[:-1])

    def _merge(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = extend(existing_df, _version="0").unionByName(
            extend(updates_df, _version="1")
        )
        return project(
            get_latest_per_key(combined_df, self.key, "_version"), updates_df.columns
        )
