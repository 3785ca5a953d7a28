"""Game outcomes, per-team result counts and season win percentages.

Each game row is labelled once (winner, loser or the two tied teams) and
then turned into one row per team side, so a single aggregation with
map-side partial counts produces wins, losses and ties together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig

OUTCOME_COLUMNS = (
    ("wins", "winning_team"), ("losses", "losing_team"),
    ("tie_1", "tie_team_1"), ("tie_2", "tie_team_2"),
)


def game_outcomes(schedules: DataFrame, cfg: AllocationConfig = DEFAULT,
                  game_types: Sequence[str] | None = None,
                  drop_unplayed: bool = False) -> DataFrame:
    """Label each game of the chosen types and seasons with its result.

    A positive ``result`` is a home win, a negative one an away win; 0 or
    NULL is a tie, in which case both teams are listed as tied and the
    winner and loser columns hold the tie label. ``drop_unplayed`` removes
    rows without a result first, so only a 0 result is a tie.
    """
    types = list(game_types) if game_types is not None else [cfg.regular_season]
    games = schedules.where(F.col("season").between(cfg.first_year, cfg.last_year)
                            & F.col("game_type").isin(types))
    if drop_unplayed:
        games = games.where(F.col("result").isNotNull())
    result, home, away = F.col("result"), F.col("home_team"), F.col("away_team")
    tie = F.lit(cfg.tie_label)
    is_tie = F.coalesce(result == 0, F.lit(True))
    return games.select(
        "game_id", "season", "week",
        F.when(result > 0, home).when(result < 0, away).otherwise(tie).alias("winning_team"),
        F.when(result > 0, away).when(result < 0, home).otherwise(tie).alias("losing_team"),
        F.when(is_tie, home).alias("tie_team_1"),
        F.when(is_tie, away).alias("tie_team_2"),
    )


def team_result_counts(outcomes: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Games per (outcome, team, season) for each of the four outcome columns."""
    stacked = outcomes.select(
        "season",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("outcome"), F.col(column).alias("team"))
            for name, column in OUTCOME_COLUMNS
        ])),
    )
    return (stacked.where(F.col("team").isNotNull() & (F.col("team") != cfg.tie_label))
            .groupBy("outcome", "team", "season")
            .agg(F.count(F.lit(1)).alias("games")))


def team_season_counts(outcomes: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Wins, losses and ties per (team abbreviation ``abv``, season), one aggregation.

    The abbreviation is called ``abv`` because Spark resolves names without
    regard to case, and the franchise name ``Team`` is attached later.
    """
    one, zero = F.lit(1), F.lit(0)
    sides = outcomes.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("winning_team").alias("abv"), one.alias("w"), zero.alias("l"), zero.alias("t")),
            F.struct(F.col("losing_team").alias("abv"), zero.alias("w"), one.alias("l"), zero.alias("t")),
            F.struct(F.col("tie_team_1").alias("abv"), zero.alias("w"), zero.alias("l"), one.alias("t")),
            F.struct(F.col("tie_team_2").alias("abv"), zero.alias("w"), zero.alias("l"), one.alias("t")),
        )),
    )
    return (sides.where(F.col("abv").isNotNull() & (F.col("abv") != cfg.tie_label))
            .groupBy("abv", "season")
            .agg(F.sum("w").cast("long").alias("wins"),
                 F.sum("l").cast("long").alias("losses"),
                 F.sum("t").cast("long").alias("ties")))


def _name_teams(counts: DataFrame, wins_teams: DataFrame) -> DataFrame:
    """Attach the franchise name of every sheet row whose abbreviation matches."""
    names = wins_teams.select(F.col("WinsTeamAbv").alias("_abv"), "Team")
    return counts.join(names, counts["abv"] == names["_abv"], "left").drop("_abv")


def win_pct_from_counts(counts: DataFrame, wins_teams: DataFrame,
                        cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Season win percentage, ties weighted, for pairs with a decided game.

    Aggregation is by abbreviation before naming, so a franchise that used
    two abbreviations in one season keeps two rows.
    """
    decided = counts.where(F.col("wins") + F.col("losses") >= 1)
    games = F.col("wins") + F.col("losses") + F.col("ties")
    pct = ((F.col("wins") + F.lit(cfg.tie_weight) * F.col("ties")) / games).alias("win_pct")
    named = _name_teams(decided.select("abv", "season", pct), wins_teams)
    return named.select(F.col("season").alias("year"), "win_pct", "Team", "abv")


def win_pct_season_from_counts(counts: DataFrame, wins_teams: DataFrame,
                               cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The win table (year, win_pct, Team) from per-team-season counts."""
    return win_pct_from_counts(counts, wins_teams, cfg).drop("abv")


def win_pct_season(outcomes: DataFrame, wins_teams: DataFrame,
                   cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Win percentage per abbreviation and season, labelled by franchise."""
    return win_pct_from_counts(team_season_counts(outcomes, cfg), wins_teams, cfg).drop("abv")


def team_season_records(outcomes: DataFrame, wins_teams: DataFrame,
                        cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Wins, losses, ties and games per abbreviation and season, tie-only pairs kept."""
    counts = team_season_counts(outcomes, cfg)
    named = _name_teams(counts, wins_teams)
    return named.select(
        F.col("abv").alias("team"), "season", "Team", "wins", "losses", "ties",
        (F.col("wins") + F.col("losses") + F.col("ties")).alias("games"),
    )
