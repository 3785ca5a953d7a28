"""Uniform shuffle of a table into shards of exact size.

How many rows of each partition go to each shard is drawn first, from the
hypergeometric distribution that a uniform shuffle of the whole table would
follow. Every partition can then deal out its rows on its own: it permutes them,
sends the drawn numbers to the shards, and the rows are permuted again there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import saved

BLOCK_ROWS = 200_000  # rows of a shard that one task orders


def draw_marked(random: np.random.Generator, marked: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows are among the ``marked`` ones when each choice is equally likely, for any number of rows.

    Each count's chance follows from the one below it by a simple ratio. Counts over 12 standard deviations off
    the mean are left out; all of them together are less likely than 1 in 10**30.
    """
    rows = marked + others
    mean = taken * marked / max(1, rows)
    reach = 20 + 12 * (mean * others / max(1, rows) * (rows - taken) / max(1, rows - 1)) ** 0.5
    low, high = max(0, taken - others, int(mean - reach)), min(taken, marked, int(mean + reach))
    counts = np.arange(low, high, dtype=np.float64)
    ratios = np.log((marked - counts) * (taken - counts)) - np.log((counts + 1) * (others - taken + counts + 1))
    chances = np.append(0.0, np.cumsum(ratios))
    chances = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(chances, random.random() * chances[-1], side="right"))


def draw_counts(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (row) sends to each shard (column) in a uniform shuffle; shard sizes are at most one apart."""
    rows = sum(partitions)
    left = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    random = np.random.default_rng(seed)
    drawn = np.zeros((len(partitions), shards), dtype=np.int64)
    for partition, size in enumerate(partitions):
        others = sum(left)
        for shard in range(shards):
            others -= left[shard]
            drawn[partition, shard] = draw_marked(random, left[shard], others, size)
            size -= int(drawn[partition, shard])
            left[shard] -= int(drawn[partition, shard])
    return drawn


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place in the shard (from 0, gapless).

    Each order of the whole table is equally likely, and shard sizes are at most
    one apart. One row of counts per partition and one per ``BLOCK_ROWS`` rows pass
    through the driver. The rows are saved first, so that a repeated task
    deals out the same ones. Equal rows are dealt like any others; an empty table
    stays empty. Input columns named like the new ones are replaced.
    """
    rows = saved(rows.drop("shard", "slot"))
    sizes = {row.partition: row["count"] for row in rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()}
    counts = draw_counts([sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)], shards, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        random = np.random.default_rng([seed, partition])
        left = counts[partition].copy() if partition < len(counts) else np.zeros(shards, dtype=np.int64)
        for batch in batches:
            now = random.multivariate_hypergeometric(left, batch.num_rows, method="marginals")
            left -= now
            shard = random.permutation(np.repeat(np.arange(shards, dtype=np.int32), now))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(random.random(batch.num_rows))],
                                             names=[*batch.schema.names, "shard", "place"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields)
    blocks = 1 + sum(sizes.values()) // shards // BLOCK_ROWS
    dealt = rows.mapInArrow(deal, f"{fields}, shard int, place double").withColumn("block", F.floor(F.col("place") * blocks))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    order = Window.partitionBy("shard", "block").orderBy("place")
    return dealt.withColumn("rank", F.row_number().over(order)).join(starts.drop("count"), ["shard", "block"]).withColumn(
        "slot", F.col("before") + F.col("rank") - 1).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into eight shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(documents, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
