"""Fetched web pages kept as files, read into the chart page table's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_html_files(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """(page_id, url, fetched_at, html) with one row per HTML file under ``path``.

    Each file is read whole (``wholetext``), so a page is never split across
    rows; files are spread over tasks like any file source. ``page_id`` is
    a stable 64-bit hash of the file's location, ``url`` the location and
    ``fetched_at`` the file's modification time.
    """
    files = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
             .text(path, wholetext=True))
    location = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(location).alias("page_id"), location.alias("url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("html"))
