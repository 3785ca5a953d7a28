"""Feed rows that silently distort cap shares, draft shares or win percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig
from capledger.functions.columns import strict_int


def _with_defects(rows: DataFrame, *found: tuple[str, Column, Column]) -> DataFrame:
    """``rows`` once for each defect they have; each defect has a name, a condition and a season."""
    marks = F.array_compact(F.array(*(
        F.when(condition, F.struct(F.lit(name).alias("defect"), season.alias("defect_season")))
        for name, condition, season in found)))
    return rows.withColumn("_mark", F.explode(marks)).select("_mark.*", *rows.columns)


def contract_year_defects(years: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """History rows whose year is no number, or whose cap charge is missing in a season of the study."""
    season = strict_int(F.col("year"))
    return _with_defects(
        years,
        ("year_not_number", ~F.coalesce(F.col("year").rlike(r"^[+-]?[0-9]+\z"), F.lit(False)), F.lit(None).cast("int")),
        ("cap_missing", F.col("cap_percent").isNull() & season.between(cfg.first_year, cfg.last_year), season))


def game_defects(schedules: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Regular-season rows without their result, with a wrong one, or replaced by a later row of the game.

    The latest date per game is an aggregation, so a game published very often is
    reduced before it is shuffled.
    """
    latest = schedules.groupBy(F.col("game_id").alias("_game")).agg(F.max("loaded_at").alias("_latest"))
    games = schedules.where((F.col("game_type") == cfg.regular_season)
                            & F.col("season").between(cfg.first_year, cfg.last_year))
    margin, season = F.col("home_score") - F.col("away_score"), F.col("season")
    dated = games.join(latest, F.col("game_id") == F.col("_game"), "left").drop("_game")
    return _with_defects(
        dated,
        ("result_missing", F.col("result").isNull() & margin.isNotNull(), season),
        ("result_wrong", F.col("result") != margin, season),
        ("game_superseded", F.col("loaded_at") < F.col("_latest"), season)).drop("_latest")


def pick_defects(picks: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Draft rows beyond the first of rows that are equal in every column, NULLs included."""
    repeats = (picks.where(F.col("season").between(cfg.first_year, cfg.last_year))
               .groupBy(*picks.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return repeats.select(F.lit("pick_repeated").alias("defect"), F.col("season").alias("defect_season"),
                          *picks.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("copy"))


def defect_counts(*defective: DataFrame) -> DataFrame:
    """Rows per defect and season over the tables of defective rows."""
    marks = [rows.select("defect", F.col("defect_season").alias("season")) for rows in defective]
    union = marks[0]
    for more in marks[1:]:
        union = union.unionByName(more)
    return union.groupBy("defect", "season").agg(F.count(F.lit(1)).alias("rows"))
