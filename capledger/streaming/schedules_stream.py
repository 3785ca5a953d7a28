"""Streams over published schedule rows."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from capledger.config import DEFAULT, AllocationConfig
from capledger.operators import outcomes
from capledger.operators.schedules import latest_by_key
from capledger.sources import schemas
from capledger.sources.lookups import load_lookup
from capledger.streaming.common import job_dir, run_until_caught_up, table_stream

BUCKETS = 64  # parts of the games table that a batch can replace on their own


def schedules_upsert_stream(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving schedule rows into a games table keyed by game_id.

    Games are spread over a fixed number of buckets by a hash of their id,
    which never changes. A batch writes new versions of the buckets that it
    touches, named after the batch, from the newest earlier versions and its own
    rows, and overwrites nothing that another batch wrote. A batch that is
    replayed after a stop therefore finds the same earlier versions and leaves
    the same table. Readers take the newest version of each bucket; older ones can
    be removed at any time. Returns the stored table.
    """
    base = out or job_dir(spark, "schedules_upsert_stream", root)
    games_path, checkpoint = os.path.join(base, "games"), os.path.join(base, "checkpoint")
    games = table_stream(spark, root, "schedules", schemas.SCHEDULES, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("game_id"), F.lit(BUCKETS)).cast("int")).persist()
        try:
            buckets = [row.bucket for row in batch.select("bucket").distinct().collect()]
            if not buckets:
                return
            stored = _newest_versions(spark, games_path, before=batch_id).where(F.col("bucket").isin(buckets))
            merged = latest_by_key(stored.unionByName(batch), "game_id", "loaded_at")
            merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(games_path, f"version={batch_id}"))
        finally:
            batch.unpersist()

    run_until_caught_up(games.writeStream.option("checkpointLocation", checkpoint)
                        .foreachBatch(merge))
    return _newest_versions(spark, games_path).drop("bucket")


def _newest_versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows of each bucket's newest version (older than ``before``); none if nothing is stored yet."""
    schema = StructType([*schemas.SCHEDULES.fields, StructField("version", LongType()), StructField("bucket", IntegerType())])
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    if before is not None:
        stored = stored.where(F.col("version") < before)
    newest = stored.groupBy("bucket").agg(F.max("version").alias("version"))  # one row per bucket
    return stored.join(F.broadcast(newest), ["bucket", "version"]).select(*schemas.SCHEDULES.fieldNames(), "bucket")


def win_pct_stream(spark: SparkSession, root: str, out: str | None = None,
                   max_files_per_trigger: int | None = None,
                   cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Maintain the regular-season win table as schedule rows arrive.

    Wins, losses and ties per team-season are a streaming aggregation whose
    state lives in the checkpointed state store, so a restart neither
    loses nor double counts a row. After each batch the full counts are
    turned into win percentages, named, and published in place of the
    previous table.
    """
    base = out or job_dir(spark, "win_pct_stream", root)
    published, checkpoint = os.path.join(base, "win_pct"), os.path.join(base, "checkpoint")
    names = load_lookup(spark, root, "wins_teams", cfg)
    games = table_stream(spark, root, "schedules", schemas.SCHEDULES, max_files_per_trigger)
    counts = outcomes.team_season_counts(outcomes.game_outcomes(games, cfg), cfg)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = outcomes.win_pct_season_from_counts(batch, names, cfg)
        table.write.mode("overwrite").parquet(published)

    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return spark.read.parquet(published)
