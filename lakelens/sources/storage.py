"""Utilities for the cluster's shared file system and for scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

FINISHED_MARKER = "_FINISHED"
# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"

_created_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_made", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise if an input path is missing, so that a mistyped location is not treated as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any data, or 0 if there are no input files."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        if rows.inputFiles()
        else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Cannot rename {source} to {target}")


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of its modification time."""
    return spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)


def _matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the `column=value` partitions under `path`, sorted lexicographically."""
    return sorted(
        folder.rpartition("=")[2]
        for folder in _matching_paths(spark, f"{path}/{column}=*")
    )


def finished_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the partitions committed by `write_folder`, sorted lexicographically."""
    markers = _matching_paths(spark, f"{path}/{column}=*/{FINISHED_MARKER}")
    return sorted(
        marker.removesuffix(f"/{FINISHED_MARKER}").rpartition("=")[2]
        for marker in markers
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    """Check whether `write_folder` has committed the folder."""
    return exists(spark, f"{path}/{FINISHED_MARKER}")


def write_folder(
    rows: DataFrame, path: str, unless_empty: bool = False, compression: str = "snappy"
) -> int:
    """Write `rows` to `path` as Parquet, add a commit marker, and return the row count.

    With `unless_empty`, the marker is omitted if no rows were written.
    """
    rows, observation = observe_row_count(rows)
    rows.write.parquet(path, "overwrite", compression=compression)
    n_rows = observation.get["n_rows"]
    if n_rows or not unless_empty:
        fs, marker = _get_fs_and_path(rows.sparkSession, f"{path}/{FINISHED_MARKER}")
        fs.create(marker).close()
    return n_rows


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which is removed when the application ends."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    path = f"{base_dir.rstrip('/')}/lakelens-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (created_paths := _created_scratch_folders.get()) is not None:
        created_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    created_paths: list[str] = []
    token = _created_scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _created_scratch_folders.reset(token)
        for path in created_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose `n_rows` is set by the first action, with no extra scan."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("n_rows")), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back to truncate lineage and keep results stable."""
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    rows, observation = observe_row_count(rows)
    return materialize(rows), observation.get["n_rows"]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    fields = StructType.fromDDL(schema)
    return rows.selectExpr(
        *(
            f"cast(`{field.name}` as {field.dataType.simpleString()})"
            for field in fields
        )
    )
