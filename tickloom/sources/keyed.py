"""A plain Parquet table with one row per key and incremental, copy-on-write updates."""

import zlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import utc_month
from tickloom.schemas import CANDLE_KEY
from tickloom.sources.files import FileSwap, Folder
from tickloom.sources.formats import PARQUET
from tickloom.sources.scratch import cached
from tickloom.sources.stores import validate_tag
from tickloom.sources.tables import create_local_df

# Maximum rows per file, which also bounds the write amplification of a single changed row.
FILE_ROWS_SETTING = "spark.tickloom.table.fileRows"
FILE_ROWS = 1_000_000
_CHANGES_PER_TASK = 500_000

CHANGE_TYPES = ("inserted", "updated", "deleted")


class KeyedTable:
    """A table stored under `path` in files sorted by `keys`, which must not be null.

    With `by_month`, the table is partitioned by the UTC `month` of its `time` column.

    A write first diffs the incoming rows against the stored rows and is a no-op if nothing changed.
    Otherwise, inserts go to new files, and only files containing an updated or deleted row are
    rewritten. It returns a count for each of the `CHANGE_TYPES` and, given a `tag`, records the
    changed keys in a change log. The input is read more than once, so materialize it first if it
    is expensive to compute. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = CANDLE_KEY,
        by_month: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._by_month = by_month
        self._values = [name for name in self._columns if name not in keys]
        self._files = FileSwap(spark, path)

    def read(
        self, since: Column | None = None, before: Column | None = None
    ) -> DataFrame:
        """Read the current rows. `by_month` tables support time filters with partition pruning."""
        df = (
            self._rows_of(self.files())
            if self._files.is_under_way()
            else self._stored()
        )
        if since is not None:
            df = df.filter(
                (F.col("month") >= utc_month(since)) & (F.col("time") >= since)
            )
        if before is not None:
            df = df.filter(
                (F.col("month") <= utc_month(before)) & (F.col("time") < before)
            )
        return df.select(*self._columns)

    def upsert(
        self,
        df: DataFrame,
        compare_cols: Sequence[str] | None = None,
        tag: str | None = None,
    ) -> Counter[str]:
        """Insert new rows and update those that differ in `compare_cols` (default: any column)."""
        self.recover()
        stored_df = self._stored()
        if self._by_month:
            months = df.select(F.unix_date(utc_month("time"))).distinct().collect()
            stored_df = stored_df.filter(
                F.unix_date("month").isin([month for (month,) in months])
            )
        # Spark broadcasts the input if it is small enough, which avoids shuffling the table.
        matched_df = stored_df.join(df, self._keys, "left_semi")
        return self._write(
            df, matched_df, self._values if compare_cols is None else compare_cols, tag
        )

    def replace(self, df: DataFrame, within: DataFrame | None = None) -> Counter[str]:
        """Overwrite the whole table with `df`, or only the rows that match a row of `within`."""
        self.recover()
        stored_df = self._stored()
        if within is not None:
            stored_df = stored_df.join(within, within.columns, "left_semi")
        return self._write(df, stored_df, self._values)

    def recover(self) -> None:
        """Complete an interrupted write. Runs before every write; reads never modify the table."""
        self._files.finish()

    def has_written(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return Folder(self._spark, f"{self._path}/{_get_change_log_path(tag)}").exists()

    def changes(self, tag: str) -> DataFrame:
        """Return the keys changed by the first write with this tag, each with its `action`."""
        folder = f"{self._path}/{_get_change_log_path(tag)}"
        schema = f"{self._schema}, action string"
        return PARQUET.read(self._spark, folder, schema).select(*self._keys, "action")

    def read_with_action(self, tag: str) -> DataFrame:
        """Read the current rows, labeled inserted, updated or unchanged by the tagged write."""
        return (
            self.read()
            .join(self.changes(tag), self._keys, "left")
            .fillna("unchanged", "action")
        )

    def files(self) -> list[str]:
        """Return the table's file names, which change whenever its content does."""
        return self._files.current()

    def _is_new(self) -> bool:
        names = [
            name
            for name in Folder(self._spark, self._path).names()
            if name[0] not in "_."
        ]
        if not all(
            name.startswith("month=" if self._by_month else "part-") for name in names
        ):
            raise ValueError(f"{self._path} holds something other than this table")
        return not names

    def _stored(self) -> DataFrame:
        """Read the stored rows with their `month` and `file`, a CRC32 of the relative file path.

        The path itself would be larger than the row. A checksum collision is harmless: it only
        causes both files to be rewritten.
        """
        if self._is_new():
            return create_local_df(
                self._spark, [], f"{self._schema}, month date, file bigint"
            )
        schema = f"{self._schema}, month date" if self._by_month else self._schema
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 if self._by_month else -1
        )
        df = self._spark.read.schema(schema).parquet(self._path)
        return df.withColumn("file", F.crc32(relative_path.cast("binary")))

    def _write(
        self,
        df: DataFrame,
        stored_df: DataFrame,
        compare_cols: Sequence[str],
        tag: str | None = None,
    ) -> Counter[str]:
        """Replace the rows in `stored_df` with `df` and return the counts by change type."""
        if self._is_new() and not tag:
            self._files.swap([], lambda folder: self._write_files(df, folder))
            return +Counter(inserted=self.read().count())

        should_log_changes = tag and not self.has_written(tag)
        with cached(self._differences(stored_df, df, compare_cols)) as diff_df:
            file_counts = diff_df.groupBy("file", "action").count().collect()
            counts = Counter()
            for _, action, count in file_counts:
                counts[action] += count
            affected_checksums = {row.file for row in file_counts}
            affected_files = [
                name
                for name in self.files()
                if zlib.crc32(name.encode()) in affected_checksums
            ]
            # With many small partitions, range partitioning would sample the stored files twice.
            changes_df = diff_df.coalesce(counts.total() // _CHANGES_PER_TASK + 1)

            def write_changes(folder: str) -> None:
                if counts:
                    self._rewrite(affected_files, changes_df, folder)
                if should_log_changes:
                    PARQUET.write(
                        changes_df.select(*self._keys, "action"),
                        f"{folder}/{_get_change_log_path(tag)}",
                    )

            if counts or should_log_changes:
                self._files.swap(affected_files, write_changes)
        return counts

    def _rewrite(self, files: list[str], changes_df: DataFrame, folder: str) -> None:
        """Write the inserted and updated rows together with the unchanged rows from `files`."""
        upserts_df = changes_df.filter(F.col("action") != "deleted").select(
            *self._columns
        )
        if not files:
            self._write_files(upserts_df, folder)
            return
        with cached(
            changes_df.filter(F.col("action") != "inserted").select(*self._keys)
        ) as stale_keys_df:
            # Populate the cache so Spark can broadcast a small key set and avoid a shuffle.
            stale_keys_df.count()
            unchanged_df = self._rows_of(files).join(
                stale_keys_df, self._keys, "left_anti"
            )
            self._write_files(
                upserts_df.union(unchanged_df.select(*self._columns)), folder
            )

    def _differences(
        self, stored_df: DataFrame, df: DataFrame, compare_cols: Sequence[str]
    ) -> DataFrame:
        """Return each changed key with its `action`, its new values and its stored `file`."""
        values = F.struct(F.lit(True), *compare_cols)
        old_df = stored_df.select(*self._keys, "file", values.alias("_old"))
        new_df = df.select(*self._columns, values.alias("_new"))
        action = (
            F.when(F.isnull("_old"), "inserted")
            .when(F.isnull("_new"), "deleted")
            .when(F.col("_old") != F.col("_new"), "updated")
        )
        joined_df = new_df.join(old_df, self._keys, "full").withColumn("action", action)
        return joined_df.filter(F.isnotnull("action")).drop("_old", "_new")

    def _rows_of(self, files: list[str]) -> DataFrame:
        if not files:
            return create_local_df(self._spark, [], self._schema).withColumns(
                self._partition()
            )
        paths = [f"{self._path}/{file}" for file in files]
        return PARQUET.read(self._spark, paths, self._schema).withColumns(
            self._partition()
        )

    def _partition(self) -> dict[str, Column]:
        return {"month": utc_month("time")} if self._by_month else {}

    def _write_files(self, df: DataFrame, folder: str) -> None:
        """Write range-partitioned files, which clusters each symbol but still splits large ones."""
        partition_cols = self._partition()
        sort_cols = [*partition_cols, *self._keys]
        df = (
            df.select(*self._columns)
            .withColumns(partition_cols)
            .repartitionByRange(*sort_cols)
        )
        max_records = self._spark.conf.get(FILE_ROWS_SETTING, str(FILE_ROWS))
        writer = df.sortWithinPartitions(*sort_cols).write.option(
            "maxRecordsPerFile", max_records
        )
        writer.partitionBy(*partition_cols).parquet(folder)


def _get_change_log_path(tag: str) -> str:
    return f"_changes/tag={validate_tag(tag)}"
