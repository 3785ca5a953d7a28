"""Stream sources, per-job folders and a versioned keyed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capledger.session import job_folder
from capledger.sources import schemas
from capledger.sources.readers import check_columns, file_schema, table_path


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root``.

    A table stored as a folder of part files streams as a whole, new files
    arriving as new batches; a table stored as one file streams from its
    parent folder, filtered to that file's name. As for batch reads, the
    files present at the start must hold the required columns.
    """
    path = table_path(root, name)
    check_columns(file_schema(spark, path), name, schemas.REQUIRED.get(name, ()))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """Folder of one stream's checkpoint and outputs, one per input folder."""
    return job_folder(spark, "streams", job, root)


def run_until_caught_up(query_writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()
