"""Append-only, snapshot and versioned stores built on immutable files.

Every write is committed by an atomic rename, so an interrupted job leaves the table unchanged and
readers never see partial output. A write may carry a `tag` that identifies its input, such as a
micro-batch, and is idempotent for that tag. Only `AppendLog` supports concurrent writers.
"""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.files import (
    SUPERSEDED,
    Folder,
    FolderWriter,
    ManagedFolder,
    publish,
)
from tickloom.sources.formats import PARQUET, FileFormat
from tickloom.sources.tables import create_local_df

_TAG_PATTERN = r"[A-Za-z0-9_-]+"
_VERSION_NAME_PATTERN = re.compile(rf"version=(\d+)(?:\.({_TAG_PATTERN}))?")


class AppendLog:
    """An append-only table with one `batch=<tag>` partition per write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Append `df` atomically and return the batch tag."""
        tag = tag or _generate_unique_tag()
        df = df.select(*StructType.fromDDL(self._schema).names)
        batch_path = f"{self._path}/batch={validate_tag(tag)}"
        publish(self._spark, batch_path, lambda folder: self._format.write(df, folder))
        return tag

    def read(self, *tags: str) -> DataFrame:
        """Read the batches with the given tags, or all batches if no tags are given."""
        paths = [f"{self._path}/batch={tag}" for tag in tags] or [self._path]
        if existing_paths := [
            path for path in paths if Folder(self._spark, path).exists()
        ]:
            return self._format.read(self._spark, existing_paths, self._schema)
        return create_local_df(self._spark, [], self._schema)


class SnapshotTable:
    """A table that is fully overwritten by every write.

    The current snapshot has a fixed location, `folder` (`<path>/snapshot=current`), so any reader
    can find it; Spark can also read it from `path`. Previous snapshots are archived under
    `_superseded`, so writing identical rows is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: FileFormat = PARQUET,
    ):
        self.folder = f"{path}/snapshot=current"
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Overwrite the table and return `folder`. The old rows stay until the write completes."""
        df = df.select(*StructType.fromDDL(self._schema).names)
        staging_folder = ManagedFolder(
            self._spark,
            self._path,
            lambda folder: self._format.write(df, folder, partition_by),
        )
        self._swap_in_next()
        if self.exists() and self._has_rows_of(staging_folder):
            staging_folder.remove()
        else:
            staging_folder.move_to(Folder(self._spark, f"{self._path}/_next"))
            self._swap_in_next()
        return self.folder

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._newest() is not None

    def read(self) -> DataFrame:
        """Read the latest complete snapshot."""
        if latest_path := self._newest():
            return self._format.read(self._spark, latest_path, self._schema)
        return create_local_df(self._spark, [], self._schema)

    def _has_rows_of(self, folder: Folder) -> bool:
        current_df = self.read()
        other_df = self._format.read(self._spark, str(folder), self._schema)
        return (
            current_df.count() == other_df.count()
            and other_df.exceptAll(current_df).isEmpty()
        )

    def _newest(self) -> str | None:
        folders = (f"{self._path}/_next", self.folder)
        return next(
            (path for path in folders if Folder(self._spark, path).exists()), None
        )

    def _swap_in_next(self) -> None:
        """Promote `_next` in two renames. If interrupted in between, `_next` still has the data."""
        pending = Folder(self._spark, f"{self._path}/_next")
        current = Folder(self._spark, self.folder)
        if pending.exists():
            if current.exists():
                current.move_to(
                    Folder(
                        self._spark,
                        f"{self._path}/{SUPERSEDED}/{_generate_unique_tag()}",
                    )
                )
            pending.move_to(current)


class Version(NamedTuple):
    """A published version in a `VersionedStore`."""

    number: int
    tag: str | None
    folder: str


class VersionedStore:
    """Stores arbitrary content, such as tables or saved models, in numbered version folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._own: dict[int, ManagedFolder] = {}

    def all(self) -> list[Version]:
        """Return the published versions that have not been retired, oldest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, Folder(self._spark, self._path).names()
        )
        return [Version(int(m[1]), m[2], f"{self._path}/{m[0]}") for m in matches if m]

    def latest(self) -> Version | None:
        """Return the latest version, or None if the store is empty."""
        return next(reversed(self.all()), None)

    def tagged(self, tag: str) -> Version | None:
        """Return the version published with `tag`, or None if there is none."""
        return next((version for version in self.all() if version.tag == tag), None)

    def next_number(self) -> int:
        """Return the next version number."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def add(self, write_fn: FolderWriter, tag: str | None = None) -> Version:
        """Publish the next version, or return the existing version with this tag."""
        version = self.tagged(tag) if tag else None
        if version is None:
            number = self.next_number()
            suffix = f".{validate_tag(tag)}" if tag else ""
            version = Version(
                number, tag, f"{self._path}/version={number:010d}{suffix}"
            )
        if folder := publish(self._spark, version.folder, write_fn):
            self._own[version.number] = folder
        return version

    def retire(self, version: Version) -> None:
        """Delete a version if this instance wrote it; otherwise archive it under `_superseded`."""
        if version.number in self._own:
            self._own.pop(version.number).remove()
        else:
            archive_path = f"{self._path}/{SUPERSEDED}/{version.number:010d}"
            Folder(self._spark, version.folder).move_to(
                Folder(self._spark, archive_path)
            )


def _generate_unique_tag() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def validate_tag(tag: str) -> str:
    """Return the tag, or raise `ValueError` if it is not safe to use in a folder name."""
    if not re.fullmatch(_TAG_PATTERN, tag):
        raise ValueError(f"a tag may hold only letters, digits, '_' and '-': {tag!r}")
    return tag
