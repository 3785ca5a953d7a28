"""Current state of each game when corrections are published as new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``; columns unchanged.

    An aggregation of ``max(struct(version, ...))`` rather than a window: the
    partial aggregation reduces repeated keys before the shuffle, so a key
    published very many times never lands whole in one task. Ties on the
    version are broken by the remaining columns, which makes the choice
    deterministic and the operation idempotent.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    latest = df.groupBy(key).agg(best)
    return latest.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                           for c in df.columns])


def schedules_latest(schedules: DataFrame) -> DataFrame:
    """One row per game_id: the row with the greatest ``loaded_at``."""
    return latest_by_key(schedules, "game_id", "loaded_at")
