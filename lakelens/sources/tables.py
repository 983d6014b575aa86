"""Tables that are written one partition at a time."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    md5,
    when,
)

from lakelens.functions.cells import is_calendar_month
from lakelens.functions.times import ALL_TIME, Period
from lakelens.operators.joins import store_for_join
from lakelens.sources import storage


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by `column` and created on first write."""

    spark: SparkSession
    path: str
    schema: str
    column: str
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not storage.exists(self.spark, self.path):
            return storage.empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def days(self, period: Collection[date] | Period = ALL_TIME) -> list[date]:
        """List the partition dates within `period`, oldest first. Requires a date-partitioned table."""
        partition_dates = map(
            date.fromisoformat,
            storage.partition_values(self.spark, self.path, self.column),
        )
        return [day for day in partition_dates if day in period]

    def read_days(self, period: Collection[date] | Period) -> DataFrame:
        """Read `period` from a date-partitioned table, without listing files in other partitions."""
        if period != ALL_TIME and (days := self.days(period)):
            folders = [f"{self.path}/{self.column}={day}" for day in days]
            return self.spark.read.load(
                folders, self.file_format, self.schema, basePath=self.path
            )
        day = col(self.column)
        return self.read().filter(
            period.holds_date(day)
            if isinstance(period, Period)
            else day.isin(list(period))
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written."""
        return self._write(df, "dynamic")["n_rows"]

    def replace_days(self, df: DataFrame, period: Collection[date] | Period) -> int:
        """Overwrite the partitions present in `df` and truncate any other existing partitions within `period`."""
        existing_days = {day for day in self.days() if day in period}
        metrics = self._write(
            df,
            "dynamic",
            noting=[collect_set(col(self.column).cast("string")).alias("days")],
        )
        for day in existing_days - set(map(date.fromisoformat, metrics["days"])):
            empty_df = storage.empty_dataframe(self.spark, self.schema).drop(
                self.column
            )
            empty_df.write.save(
                f"{self.path}/{self.column}={day}", self.file_format, "overwrite"
            )
        return metrics["n_rows"]

    def overwrite(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Overwrite the whole table, sorting each file. Materialize `df` first if it reads from this table."""
        return self._write(df, "static", sort_by)["n_rows"]

    def _write(
        self,
        df: DataFrame,
        overwrite_mode: str,
        sort_by: Sequence[str] = (),
        noting: Sequence[Column] = (),
    ) -> dict:
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        observation = Observation()
        (
            df.hint("rebalance", self.column)
            .observe(observation, count("*").alias("n_rows"), *noting)
            .sortWithinPartitions(self.column, *sort_by)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .option("parquet.compression", "snappy")
            .save(self.path, self.file_format, "overwrite", partitionBy=self.column)
        )
        return observation.get


class MonthlyTable:
    """A table partitioned by a manually entered month label.

    A label that is not a valid calendar month may be empty or unsafe in a path. Its hash is used as the
    partition value, and the original label is stored in the rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        self.path = path
        self.column = column
        self._table = PartitionedTable(
            spark, path, f"{schema}, odd_label string", column
        )

    @property
    def _stored(self) -> PartitionedTable:
        """The underlying table, after completing any interrupted overwrite that was fully staged."""
        self._finish_swap()
        return self._table

    def read(self) -> DataFrame:
        """Read all rows with their original month labels."""
        return self._from_stored(self._stored.read())

    def read_months(self, months_df: DataFrame) -> DataFrame:
        """Read the months present in `months_df`, without scanning other partitions."""
        partitions_df = store_for_join(
            self._to_stored(months_df).select(self.column).distinct()
        )
        # Dynamic partition pruning requires a filter on the other join side. Partition values are never empty.
        filtered_df = partitions_df.filter(col(self.column) > "")
        return self._from_stored(
            self._stored.read().join(filtered_df, self.column, "left_semi")
        )

    def replace_months(self, df: DataFrame) -> int:
        """Overwrite only the months present in `df`."""
        return self._stored.replace_partitions(self._to_stored(df))

    def overwrite(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Overwrite the whole table, sorting each file. `df` may read from this table.

        The new table is written to a staging path and the old one is kept as a backup, so a failure loses no data.
        """
        staging_table = replace(
            self._stored, path=f"{self.path}.staged-{uuid.uuid4().hex}"
        )
        n_rows = staging_table.overwrite(self._to_stored(df), sort_by)
        storage.rename(staging_table.spark, staging_table.path, f"{self.path}.next")
        self._finish_swap()
        return n_rows

    def _finish_swap(self) -> None:
        spark = self._table.spark
        pending_path = f"{self.path}.next"
        if storage.exists(spark, pending_path):
            if storage.exists(spark, self.path):
                storage.rename(
                    spark, self.path, f"{self.path}.replaced-{uuid.uuid4().hex}"
                )
            storage.rename(spark, pending_path, self.path)

    def _from_stored(self, df: DataFrame) -> DataFrame:
        label = coalesce("odd_label", self.column).alias(self.column)
        return df.select(label, *df.drop("odd_label", self.column).columns)

    def _to_stored(self, df: DataFrame) -> DataFrame:
        invalid_label = when(~is_calendar_month(self.column), col(self.column))
        partition_value = coalesce(concat(lit("odd-"), md5(invalid_label)), self.column)
        return df.withColumns(
            {"odd_label": invalid_label, self.column: partition_value}
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores one full snapshot per date in `column` to support point-in-time reads."""

    spark: SparkSession
    path: str
    schema: str
    column: str = "snapshot_date"

    def write(self, df: DataFrame, day: date) -> int:
        """Write or overwrite the snapshot for `day`, even if empty, and return the row count."""
        return storage.write_folder(df, f"{self.path}/{self.column}={day}")

    def dates(self) -> list[date]:
        """List the dates of committed snapshots, oldest first."""
        return list(
            map(
                date.fromisoformat,
                storage.finished_partitions(self.spark, self.path, self.column),
            )
        )

    def as_of(self, day: date, required: bool = False) -> DataFrame:
        """Read the latest snapshot on or before `day`, including its date column.

        If there is none, return an empty DataFrame, or raise FileNotFoundError if `required` is set.
        """
        latest_date = max(
            (snapshot_date for snapshot_date in self.dates() if snapshot_date <= day),
            default=None,
        )
        if latest_date is None and required:
            raise FileNotFoundError(f"{self.path} has no snapshot on or before {day}")
        if latest_date is None:
            return storage.empty_dataframe(
                self.spark, f"{self.schema}, {self.column} date"
            )
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{self.column}={latest_date}"
        )
        return df.withColumn(self.column, lit(latest_date))


@dataclass(frozen=True)
class BatchTable:
    """A streaming sink with one partition per micro-batch, so that replaying a batch is idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write or overwrite one batch and return its row count."""
        return storage.write_folder(
            storage.conform_to_schema(df, self.schema), f"{self.path}/batch={batch_id}"
        )

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            batch_ids = storage.finished_partitions(self.spark, self.path, "batch")
        if not batch_ids:
            return storage.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/batch={n}" for n in batch_ids)
        )
