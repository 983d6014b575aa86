"""Merge-on-read upserts on plain Parquet.

Each write adds a versioned folder containing only the changed rows, and readers merge those deltas
with the latest full snapshot. Write cost is therefore proportional to the change size. Writes never modify
files being read and are not committed until their marker file exists, so an interrupted job is safe to rerun.
A table supports one writer at a time.

Version folders are grouped into rack/shelf partitions, which are listed only back to the latest snapshot.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    rank,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
)

from lakelens.sources import storage

DELETED_COLUMN = "is_deleted"
CHANGES, FULL = "changes", "full"
MIN_CHANGED_FRACTION = 0.1
MAX_CHANGE_FOLDERS = 256
SHELF_SIZE = 32
# Lookup keys that differ only in these low bits are grouped into one range predicate.
KEY_RANGE_BITS = 16
MAX_KEY_RANGES = 64

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key. A key may have a few rows, such as the labels of an issue."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 16
    # Below this snapshot size, a full scan is faster than computing key ranges for pruning.
    prune_from_bytes: int = 64 * 1024 * 1024
    compression: str = "snappy"

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return next(self._newest_first(CHANGES), 0)

    def read(
        self, version: int | None = None, only: Transform = lambda df: df
    ) -> DataFrame:
        """Read the current rows, or the rows as of `version`.

        `only` is applied to the snapshot before the deltas are merged. Use it to push down semi joins, which
        Spark would not do on its own, so that excluded rows are never shuffled.
        """
        layers = self._layers(version)
        if layers is None:
            return storage.empty_dataframe(self.spark, self.schema)
        kind, base_version, delta_versions = layers
        snapshot_df = self._scan(kind, [base_version]).drop("version")
        df = only(snapshot_df)
        if delta_versions:
            changed_keys_df = self._scan(CHANGES, delta_versions).select(*self.keys)
            df = df.join(changed_keys_df, list(self.keys), "left_anti").unionByName(
                only(self._net(delta_versions))
            )
        return df.filter(~col(DELETED_COLUMN)).select(
            snapshot_df.drop(DELETED_COLUMN).columns
        )

    def read_keys(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows matching `keys_df`, which must contain at least the first key column.

        For clustered integer keys, Parquet statistics are used to skip files with no matches.
        """
        join_keys = [key for key in self.keys if key in keys_df.columns]
        predicate = self._near(keys_df, version)
        return self.read(
            version,
            lambda df: df.filter(predicate).join(keys_df, join_keys, "left_semi"),
        )

    def written_since(self, version: int) -> DataFrame:
        """Return every row written after `version`, including superseded rows."""
        return (
            self._scan(CHANGES, self._writes_after(version))
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN, "version")
        )

    def current_since(self, version: int) -> DataFrame:
        """Return the current rows written after `version`, without scanning older versions."""
        return (
            self._net(self._writes_after(version))
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted after `version`."""
        return (
            self._scan(CHANGES, self._writes_after(version))
            .select(*self.keys)
            .distinct()
        )

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> int:
        """Delete the keys in `remove`, then upsert `df`, replacing all stored rows for its keys.

        Returns the number of changes written. An empty write does not advance the version.
        """
        return self._commit(self._as_changes(df, remove), self.version() + 1)

    def newer(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Filter `df` (one row per key) to rows that are new or sort after the stored row by `order_by`.

        A key lookup evaluates `df` a second time, so the table is read in full if it is smaller than `df`.
        """
        existing_df = self.read() if self._is_smaller_than(df) else self.read_keys(df)
        existing_df = existing_df.select(*self.keys, struct(*order_by).alias("_stored"))
        is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
        return (
            df.join(existing_df, list(self.keys), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def reconcile(
        self,
        desired_df: DataFrame,
        existing_df: DataFrame,
        transform: Transform = lambda df: df,
    ) -> int:
        """Sync `existing_df`, a subset of this table with one row per key, to match `desired_df`.

        Rows are compared on the columns of `existing_df`. Only changed rows are passed to `transform` and written.
        """
        if self.version() == 0:
            return self.upsert(transform(desired_df))
        row_hash = unhex(sha2(to_json(struct(*existing_df.columns)), 256))
        joined_df = desired_df.withColumn("_wanted", row_hash).join(
            existing_df.select(*self.keys, row_hash.alias("_stored")),
            list(self.keys),
            "full",
        )
        diff_df = joined_df.filter(~col("_wanted").eqNullSafe(col("_stored")))
        return self._commit(
            transform(diff_df).withColumn(DELETED_COLUMN, isnull("_wanted")),
            self.version() + 1,
        )

    def follow(self, source: "KeyedTable", transform: Transform) -> int:
        """Incrementally sync from a source table with the same keys, applying `transform` to its changed rows.

        This table commits under the source's version number to track which versions it has processed.
        """
        pending_versions = source._writes_after(self.version())
        if not pending_versions:
            return 0
        changes_df = source._net(pending_versions)
        df = transform(changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN))
        return self._commit(
            self._as_changes(df, changes_df), pending_versions[-1], unless_empty=False
        )

    def compact(self) -> None:
        """Write a full snapshot sorted by key so readers can skip older versions, which are retained as history."""
        version = self.version()
        if version and not storage.is_finished(self.spark, self._folder(FULL, version)):
            sorted_df = (
                self.read()
                .repartitionByRange(*self.keys)
                .sortWithinPartitions(*self.keys)
            )
            storage.write_folder(
                self._as_changes(sorted_df),
                self._folder(FULL, version),
                False,
                self.compression,
            )

    def _as_changes(self, df: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        changes_df = df.withColumn(DELETED_COLUMN, lit(False))
        if remove is None or self.version() == 0:
            return changes_df
        tombstones_df = remove.select(*self.keys, lit(True).alias(DELETED_COLUMN))
        return changes_df.unionByName(tombstones_df, allowMissingColumns=True)

    def _commit(
        self, changes_df: DataFrame, version: int, unless_empty: bool = True
    ) -> int:
        changes_df = storage.conform_to_schema(
            changes_df, f"{self.schema}, {DELETED_COLUMN} boolean"
        )
        n_changes = storage.write_folder(
            changes_df, self._folder(CHANGES, version), unless_empty, self.compression
        )
        if self._is_worth_compacting():
            self.compact()
        return n_changes

    def _layers(self, version: int | None = None) -> tuple[str, int, list[int]] | None:
        """Return the base snapshot's kind and version, plus later deltas. The first write counts as a snapshot."""
        snapshot_version = next(
            (v for v in self._newest_first(FULL) if version is None or v <= version), 0
        )
        delta_versions = [
            v
            for v in self._writes_after(snapshot_version)
            if version is None or v <= version
        ]
        if snapshot_version:
            return FULL, snapshot_version, delta_versions
        return (
            (CHANGES, delta_versions[0], delta_versions[1:]) if delta_versions else None
        )

    def _near(self, keys_df: DataFrame, version: int | None) -> Column:
        """Build a Parquet pushdown predicate on the first key column that covers every key in `keys_df`."""
        key, layers = self.keys[0], self._layers(version)
        if not layers or dict(keys_df.dtypes)[key] not in ("int", "bigint"):
            return lit(True)
        if (
            storage.size_in_bytes(self.spark, self._folder(*layers[:2]))
            < self.prune_from_bytes
        ):
            return lit(True)
        buckets = keys_df.dropna(subset=key).groupBy(
            shiftright(key, KEY_RANGE_BITS).alias("stretch")
        )
        ranges_df = storage.materialize(
            buckets.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        )
        key_ranges = ranges_df.take(MAX_KEY_RANGES + 1)
        if len(key_ranges) > MAX_KEY_RANGES:
            key_ranges = ranges_df.agg(
                F.min("low").alias("low"), F.max("high").alias("high")
            ).collect()
        return expr(
            " or ".join(
                f"`{key}` between {row.low} and {row.high}" for row in key_ranges
            )
            or "false"
        )

    def _is_smaller_than(self, df: DataFrame) -> bool:
        """Check whether the table exists and its active files are smaller than the estimated size of `df`."""
        layers = self._layers()
        if layers is None:
            return False
        kind, base_version, delta_versions = layers
        folders = [
            self._folder(kind, base_version),
            *(self._folder(CHANGES, version) for version in delta_versions),
        ]
        return sum(
            storage.size_in_bytes(self.spark, folder) for folder in folders
        ) < storage.estimated_bytes(df)

    def _is_worth_compacting(self) -> bool:
        """Check whether the deltas are large or numerous enough to justify rewriting the table."""
        kind, base_version, delta_versions = self._layers() or (CHANGES, 0, [])
        if len(delta_versions) < self.compact_after:
            return False
        delta_bytes = sum(
            storage.size_in_bytes(self.spark, self._folder(CHANGES, v))
            for v in delta_versions
        )
        snapshot_bytes = storage.size_in_bytes(
            self.spark, self._folder(kind, base_version)
        )
        return (
            delta_bytes >= MIN_CHANGED_FRACTION * snapshot_bytes
            or len(delta_versions) >= MAX_CHANGE_FOLDERS
        )

    def _net(self, versions: Sequence[int]) -> DataFrame:
        """Return the latest changes for each key across `versions`, including tombstones."""
        changes_df = self._scan(CHANGES, versions)
        if len(versions) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            changes_df = changes_df.withColumn("_age", version_rank).filter("_age = 1")
        return changes_df.drop("version", "_age")

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, version int"
        if not versions:
            return storage.empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(
            *(self._folder(kind, version) for version in versions)
        ).drop("rack", "shelf")

    def _writes_after(self, version: int) -> list[int]:
        return sorted(takewhile(lambda v: v > version, self._newest_first(CHANGES)))

    def _newest_first(self, kind: str) -> Iterator[int]:
        """Yield the committed versions of `kind` in descending order, listing partitions lazily."""

        def list_descending(list_fn: Callable, folder: str, column: str) -> list[int]:
            return sorted(
                map(int, list_fn(self.spark, f"{self.path}/{kind}{folder}", column)),
                reverse=True,
            )

        for rack in list_descending(storage.partition_values, "", "rack"):
            for shelf in list_descending(
                storage.partition_values, f"/rack={rack}", "shelf"
            ):
                yield from list_descending(
                    storage.finished_partitions,
                    f"/rack={rack}/shelf={shelf}",
                    "version",
                )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/rack={version // SHELF_SIZE**2}/shelf={version // SHELF_SIZE}/version={version}"
