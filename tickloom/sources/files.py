"""Folder operations for any Hadoop-compatible file system."""

import copy
import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import SparkSession

FolderWriter = Callable[[str], object]

# Readers skip folders whose names begin with an underscore.
STAGING, SUPERSEDED = "_staging", "_superseded"


class Folder:
    """A folder that may or may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def part_files(self) -> list[str]:
        """Return the sorted relative paths of the data files in the folder and its partitions."""
        paths = []
        for name in self.names():
            if name.startswith("part-"):
                paths.append(name)
            elif "=" in name:
                paths += (f"{name}/{file}" for file in self.entry(name).part_files())
        return paths

    def entry(self, name: str) -> Self:
        """Return the child file or folder with the given name."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._path)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(
                f"cannot rename {self._path.toString()} to {target._path.toString()}"
            )


class ManagedFolder(Folder):
    """A folder written by the current run. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, write_fn: FolderWriter):
        path = f"{parent}/{STAGING}/{uuid.uuid4().hex}"
        write_fn(path)
        super().__init__(spark, path)

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self._path = target._path

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)


def publish(
    spark: SparkSession, target: str, write_fn: FolderWriter
) -> ManagedFolder | None:
    """Atomically publish the folder `target` and return it, or None if it already exists.

    `write_fn` creates a folder under `_staging`, which is then renamed. A target published by an
    earlier attempt is left unchanged. The write still runs in that case, because a replayed
    micro-batch must be consumed for its state to advance.
    """
    staged = ManagedFolder(spark, posixpath.dirname(target), write_fn)
    destination = Folder(spark, target)
    if destination.exists():
        staged.remove()
        return None
    staged.move_to(destination)
    return staged


class FileSwap:
    """Replaces a subset of a table's files so that a crash at any point causes no data loss.

    The commit point is a single rename that publishes the new files and the names of the old ones
    as `_next`. If the swap is interrupted after that, the next writer completes it. Old files are
    deleted if this instance wrote them, and otherwise moved to `_superseded`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._table = Folder(spark, path)
        self._own: dict[str, ManagedFolder] = {}

    def is_under_way(self) -> bool:
        """Return whether a swap has been committed but not yet fully applied."""
        return self._table.entry("_next").exists()

    def current(self) -> list[str]:
        """Return the relative paths of the table's active files, including any still in `_next`."""
        pending = self._table.entry("_next")
        retained_files = set(self._table.part_files()) - set(
            pending.entry("_old").part_files()
        )
        return [
            *sorted(retained_files),
            *(f"_next/{name}" for name in pending.part_files()),
        ]

    def swap(self, old_files: Sequence[str], write_fn: FolderWriter) -> None:
        """Replace `old_files` with the output of `write_fn`, including its `_changes` logs."""
        pending = ManagedFolder(self._spark, self._path, write_fn)
        for name in old_files:
            pending.entry(f"_old/{name}").create()
        pending.move_to(self._table.entry("_next"))
        self._own |= self._move_in(pending)
        pending.remove()

    def finish(self) -> None:
        """Complete an interrupted swap, if there is one."""
        if (pending := self._table.entry("_next")).exists():
            self._move_in(pending)
            pending.move_to(self._table.entry(f"{SUPERSEDED}/_{uuid.uuid4().hex}"))

    def _move_in(self, pending: Folder) -> dict[str, Folder]:
        for name in pending.entry("_old").part_files():
            if name in self._own:
                self._own.pop(name).remove()
            elif (file := self._table.entry(name)).exists():
                file.move_to(self._table.entry(f"{SUPERSEDED}/{name}"))
        change_logs = (f"_changes/{name}" for name in pending.entry("_changes").names())
        entries = {
            name: pending.entry(name) for name in (*pending.part_files(), *change_logs)
        }
        for name, entry in entries.items():
            entry.move_to(self._table.entry(name))
        return entries
