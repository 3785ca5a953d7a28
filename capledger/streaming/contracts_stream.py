"""Streams over published contract records."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from capledger.config import DEFAULT, AllocationConfig
from capledger.operators import contracts as cap
from capledger.sources import schemas
from capledger.sources.lookups import load_lookup
from capledger.streaming.common import job_dir, run_until_caught_up, table_stream

CONTRACTS_STREAM_SCHEMA = schemas.CONTRACTS

ALLOCATION_SCHEMA = StructType([
    StructField("player", StringType()), StructField("otc_id", LongType()),
    StructField("year", IntegerType()), StructField("team", StringType()),
    StructField("position", StringType()), StructField("num_positions", LongType()),
    StructField("cap_pct_team", DoubleType()), StructField("cap_pct_lg", DoubleType()),
])


def contract_years_stream(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None,
                          cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Flatten contract histories as contracts arrive, appending rows to a table.

    Flattening is stateless, so each batch's rows are appended by the file
    sink, whose commit log together with the checkpoint makes every row
    land exactly once, across restarts too. Returns the output table.
    """
    base = out or job_dir(spark, "contract_years_stream", root)
    output, checkpoint = os.path.join(base, "rows"), os.path.join(base, "checkpoint")
    contracts = table_stream(spark, root, "contracts", CONTRACTS_STREAM_SCHEMA, max_files_per_trigger)
    rows = cap.contract_years(contracts, cfg)
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", output))
    return spark.read.parquet(output)


def cap_allocation_stream(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None,
                          cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Keep the player-level cap allocation current as contracts arrive.

    The allocation depends only on the distinct cleaned player-year rows,
    so the stream keeps each batch's distinct rows under
    ``year=<y>/batch=<id>``, which a replayed batch simply rewrites. Rows that
    several batches brought are made distinct when they are read, so the
    stream itself holds no state.

    Every step of the allocation (counts per player-year, residual per
    team-year) stays within one season, so after a batch only the seasons
    it touched are recomputed, from all kept rows of those seasons, and
    only their partitions of the published table are replaced. The
    seasons touched are at most the configured season range, a bounded
    list the driver may hold.
    """
    base = out or job_dir(spark, "cap_allocation_stream", root)
    kept, published = os.path.join(base, "clean_rows"), os.path.join(base, "allocation")
    checkpoint = os.path.join(base, "checkpoint")
    positions = load_lookup(spark, root, "contract_positions", cfg)
    contracts = table_stream(spark, root, "contracts", CONTRACTS_STREAM_SCHEMA, max_files_per_trigger)
    clean = cap.named_contract_years(cap.contract_years(contracts, cfg), positions, cfg)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            _publish_rows(batch, batch_id)
        finally:
            batch.unpersist()

    def _publish_rows(batch: DataFrame, batch_id: int) -> None:
        years = sorted(r.year for r in batch.select("year").distinct().collect())
        if not years:
            return
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("year", "batch").parquet(kept))
        rows = (spark.read.schema(_kept_schema(batch)).parquet(kept)
                .where(F.col("year").isin(years)).select(*cap.CLEAN_COLUMNS).distinct())
        allocation = cap.cap_allocation_from(cap.split_cap_share(rows, cfg),
                                             cap.residual_cap(rows), cfg)
        (allocation.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(published))

    run_until_caught_up(clean.writeStream.outputMode("append")
                        .option("checkpointLocation", checkpoint).foreachBatch(publish))
    try:
        result = spark.read.parquet(published)
    except AnalysisException:
        return spark.createDataFrame([], ALLOCATION_SCHEMA)
    return result.select(*[F.col(c).cast(ALLOCATION_SCHEMA[c].dataType) for c in cap.ALLOCATION_COLUMNS])


def _kept_schema(batch: DataFrame) -> StructType:
    """Schema of the kept rows, partition columns included."""
    return StructType(batch.schema.fields + [StructField("batch", LongType())])
