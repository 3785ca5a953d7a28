"""Scans of the input tables with declared schemas and entry checks."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from capledger.functions.columns import nan_to_null
from capledger.session import application_id
from capledger.sources import schemas


class MissingColumnsError(ValueError):
    """An input lacks a column the job requires."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def check_columns(actual: StructType, name: str, required: tuple[str, ...]) -> None:
    have = set(actual.fieldNames())
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns {missing}")
    if name == "contracts" and not isinstance(actual["cols"].dataType, ArrayType):
        raise MissingColumnsError("contracts.cols must be an array of history elements")


# Footer schemas already checked, per application and path.
_CHECKED: dict[tuple[str, str], StructType] = {}


def file_schema(spark: SparkSession, path: str) -> StructType:
    """Schema stored in the Parquet footers of ``path``, looked up once per application."""
    key = (application_id(spark), path)
    if key not in _CHECKED:
        _CHECKED[key] = spark.read.parquet(path).schema
    return _CHECKED[key]


def csv_path(root: str, name: str) -> str:
    """Location of a table kept as CSV with a header row: ``<root>/<name>.csv``."""
    return os.path.join(root, f"{name}.csv")


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None,
               required: tuple[str, ...] | None = None) -> DataFrame:
    """Read ``name`` with its declared schema, failing on a missing required column.

    The table is ``<name>.parquet``; a hand-made lookup sheet may instead be
    ``<name>.csv`` with a header row. The stored column names are consulted
    first (Parquet footers or the CSV header; no data is read) so that a
    column absent from the data raises instead of being filled with NULLs.
    """
    schema = schema or schemas.SCHEMAS[name]
    required = schemas.REQUIRED.get(name, ()) if required is None else required
    path = table_path(root, name)
    try:
        stored = file_schema(spark, path)
    except AnalysisException:
        csv = csv_path(root, name)
        try:
            header = spark.read.option("header", True).csv(csv).schema
        except AnalysisException:
            raise FileNotFoundError(f"{name}: neither {path} nor {csv} exists") from None
        check_columns(header, name, required)
        return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
                .option("mode", "FAILFAST").csv(csv))
    check_columns(stored, name, required)
    return spark.read.schema(schema).parquet(path)


def read_contracts(spark: SparkSession, root: str, history_fields: str = "used") -> DataFrame:
    """Contracts with NaN guaranteed money turned into NULL.

    ``history_fields="used"`` reads only year, team and cap_percent of each
    history element; ``"all"`` keeps every nested field.
    """
    element = schemas.HISTORY_ELEMENT_USED if history_fields == "used" else schemas.HISTORY_ELEMENT
    schema = schemas.with_history_fields(schemas.CONTRACTS, element)
    df = read_table(spark, root, "contracts", schema)
    return df.withColumn("guaranteed", nan_to_null(F.col("guaranteed")))


def read_draft_picks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "draft_picks")


def read_schedules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schedules")


def read_chart_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_pages")
