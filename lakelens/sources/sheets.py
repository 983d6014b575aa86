"""Readers for CSV and Parquet spreadsheet exports, whose original headers may contain line breaks."""

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lakelens.sources import storage

# Maps each sheet's source headers to bronze column names.
HEADERS = {
    "usage_sheet": {
        "데이터_추출일자": "extract_date",
        "도메인명": "domain_name",
        "메일개수": "mail_count",
        "용량_Bytes": "usage_bytes",
        "사용자수_active": "active_users",
    },
    "contract_sheet": {
        "번호": "contract_no",
        "고객명": "customer_name",
        "도메인명": "domain_name",
        "공공분류": "public_sector_type",
        "CSP": "csp",
        "계약_용량_GB": "contract_gb",
        "계약_USER": "contract_users",
        "최초_오픈일": "open_date",
        "계약일": "contract_date",
    },
    "contact_sheet": {
        "도메인명": "domain_name",
        "담당자명": "contact_name",
        "이메일": "email",
        "현재_담당": "is_current_contact",
    },
}
MAX_HEADER_LINES = 200
MAX_CONCURRENT_HEADER_READS = 16


def read_export(spark: SparkSession, export_folder: str, sheet: str) -> DataFrame:
    """Read `<sheet>.csv` or `<sheet>.parquet` (a file or a folder), with all sheet columns as strings."""
    csv_path = f"{export_folder}/{sheet}.csv"
    if not storage.exists(spark, csv_path):
        return read_parquet_export(spark, f"{export_folder}/{sheet}.parquet", sheet)
    files_by_header = _group_files_by_header(
        spark, csv_path, partial(_read_header_record, spark)
    )
    dfs = (
        _read_csv(_build_reader(spark, csv_path), files, header)
        for header, files in files_by_header.items()
    )
    return _union_by_name([with_bronze_names(df, sheet) for df in dfs])


def read_parquet_export(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Read a Parquet file or folder. Every file must have all the sheet's columns, but header spelling may vary."""
    files_by_schema = _group_files_by_header(
        spark, path, lambda file: spark.read.parquet(file).schema
    )
    dfs = (
        _build_reader(spark, path).schema(schema).parquet(*files)
        for schema, files in files_by_schema.items()
    )
    return _union_by_name([with_bronze_names(df, sheet) for df in dfs])


def with_bronze_names(df: DataFrame, sheet: str) -> DataFrame:
    """Select the sheet's columns as strings with their bronze names, plus `ingest_date` if present.

    Columns are matched by source header (ignoring line breaks) or bronze name. Raises ValueError if any is missing.
    """
    column_mapping = HEADERS[sheet]
    headers = [header.replace("\r", "").replace("\n", "") for header in df.columns]
    df = df.toDF(*(column_mapping.get(header, header) for header in headers))
    if missing := [
        header for header, name in column_mapping.items() if name not in df.columns
    ]:
        raise ValueError(f"{sheet} lacks the columns {missing}; it has {headers}")
    string_columns = [col(name).cast("string") for name in column_mapping.values()]
    ingest_date_columns = (
        [col("ingest_date").cast("date")] if "ingest_date" in headers else []
    )
    return df.select(*string_columns, *ingest_date_columns)


def _group_files_by_header(
    spark: SparkSession, path: str, read_header: Callable[[str], Hashable]
) -> dict:
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files = [file for file in files if storage.size_in_bytes(spark, file)]
    if not files:
        raise ValueError(f"{path} has no header record")
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(files, pool.map(read_header, files)):
            files_by_header[header].append(file)
    return files_by_header


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Build a reader that preserves the partition columns of files under `path`."""
    return (
        spark.read
        if storage.is_file(spark, path)
        else spark.read.option("basePath", path)
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_csv(reader: DataFrameReader, files: list[str], header: str) -> DataFrame:
    # Without an explicit lineSep, the reader detects a line break inside a header as the record separator
    # and normalizes the line breaks inside cells to match.
    column_names = next(csv.reader(io.StringIO(header, newline="")))
    return reader.csv(
        files,
        schema=StructType([StructField(name, StringType()) for name in column_names]),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        lineSep="\r\n" if header.endswith("\r") else "\n",
    )


def _read_header_record(spark: SparkSession, path: str) -> str:
    lines = []
    for (line,) in spark.read.text(path, lineSep="\n").take(MAX_HEADER_LINES):
        lines.append(line)
        if "".join(lines).count('"') % 2 == 0:
            return "\n".join(lines)
    raise ValueError(f"{path} has no header record")
