"""Writers of the published outputs. Every write replaces earlier output.

Spark writes through its commit protocol: files appear in the target only
when the job commits, and ``overwrite`` replaces the whole output, so a
rerun after a stop leaves the same files as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; NULL is written as an empty field, and text keeps its outer spaces."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with the declared column types."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
