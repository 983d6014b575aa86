"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelens import definitions
from lakelens.sources import storage
from lakelens.sources.raw import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing fields are null). `schema` is DDL or a raw table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in records
    ]
    assert all(set(row) <= set(struct.names) for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark, schema: str, records):
    """Create a DataFrame from the same inputs as `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, records))


def collect_dicts(df) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, column_fn, data_type: str, values) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"position int, value {data_type}", enumerate(values))
    results = collect_dicts(
        df.select("position", column_fn(df["value"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables of a dataset."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(data_dir, definitions.statement(name))


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if column_name == "tool_args" and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _round_floats(value):
    if isinstance(value, list):
        return [_round_floats(item) for item in value]
    return float(f"{value:.4g}") + 0.0 if isinstance(value, float) else value


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).replace(" not null", "")
    )


def assert_same_table(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_columns, expected_columns = (
        [(f.name, _normalize_type(f.type)) for f in tbl.schema] for tbl in tables
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    actual_rows, expected_rows = (
        sorted(
            (
                [_normalize_value(*cell) for cell in row.items()]
                for row in tbl.to_pylist()
            ),
            key=lambda r: repr(_round_floats(r)),
        )
        for tbl in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before_write(table_name: str):
    """Inject a failure just before the write to `table_name` and assert that the enclosed job raises it."""
    write_folder = storage.write_folder

    def write_or_fail(df, path, *args):
        if table_name in Path(path).parts:
            raise RuntimeError("stopped for the test")
        return write_folder(df, path, *args)

    with patch.object(storage, "write_folder", write_or_fail), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


def optimized_plan(df) -> str:
    """Return the optimized logical plan."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def final_plan(df) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
