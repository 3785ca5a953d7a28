"""Team strength from who beat whom, by a paired-comparison model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_pairings(outcomes: DataFrame, wins_teams: DataFrame) -> DataFrame:
    """(year, team, opponent, games, points): one row per season and pair of teams, wins 1 point and ties half.

    Abbreviations become franchise names where the sheet has one, so a game
    between two abbreviations of one franchise is left out.
    """
    sides = outcomes.select(
        F.col("season").alias("year"),
        F.coalesce("tie_team_1", "winning_team").alias("_first"), F.coalesce("tie_team_2", "losing_team").alias("_second"),
        F.when(F.col("tie_team_1").isNull(), 1.0).otherwise(0.5).alias("_points"))
    counted = sides.groupBy("year", "_first", "_second", "_points").agg(F.count(F.lit(1)).alias("games"))
    for side in ("_first", "_second"):
        sheet = wins_teams.select(F.col("WinsTeamAbv").alias(f"{side}_abv"), F.col("Team").alias(f"{side}_name"))
        counted = counted.join(sheet, F.col(side) == F.col(f"{side}_abv"), "left").withColumn(
            side, F.coalesce(f"{side}_name", side))
    first_is_less = F.col("_first") < F.col("_second")
    points = F.col("_points") * F.col("games")
    return (counted.where(F.col("_first") != F.col("_second"))
            .groupBy("year", F.least("_first", "_second").alias("team"), F.greatest("_first", "_second").alias("opponent"))
            .agg(F.sum("games").alias("games"),
                 F.sum(F.when(first_is_less, points).otherwise(F.col("games") - points)).alias("points")))


def fit_ratings(games: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Ratings that make the results most likely, less half their squared length.

    ``games`` and ``points`` are teams x teams: how often two teams met and what the
    first took from it. Newton's method with shortened steps; the sum is strictly
    concave, so it has one maximum and every season converges.
    """
    def gain(ratings: np.ndarray) -> float:
        gaps = ratings[:, None] - ratings
        return float(-(points * np.logaddexp(0, -gaps)).sum() - (ratings**2).sum() / 2)

    ratings = np.zeros(len(games))
    for _ in range(200):
        chance = 1 / (1 + np.exp(ratings - ratings[:, None]))
        slope = (points - games * chance).sum(axis=1) - ratings
        curve = games * chance * (1 - chance)
        step = np.linalg.solve(np.diag(curve.sum(axis=1) + 1) - curve, slope)
        while gain(ratings + step) < gain(ratings) and np.abs(step).max() > 1e-14:
            step /= 2
        ratings = ratings + step
        if np.abs(step).max() < 1e-13:
            break
    return ratings - ratings.mean()


def _rated(pairs: pa.Table) -> pa.Table:
    first, second = pairs.column("team").to_pylist(), pairs.column("opponent").to_pylist()
    teams = sorted({*first, *second})
    place = {team: i for i, team in enumerate(teams)}
    games, points = np.zeros((len(teams), len(teams))), np.zeros((len(teams), len(teams)))
    for a, b, met, won in zip(first, second, pairs.column("games").to_pylist(), pairs.column("points").to_pylist()):
        games[place[a], place[b]] = games[place[b], place[a]] = met
        points[place[a], place[b]], points[place[b], place[a]] = won, met - won
    strength = 1 / (1 + np.exp(-fit_ratings(games, points)))
    played = games.sum(axis=1)
    return pa.table({"year": pa.array([pairs.column("year")[0].as_py()] * len(teams), pa.int32()), "team": teams,
                     "games": played.astype(np.int64), "strength": strength, "opponent_strength": games @ strength / played})


def team_strength_by_season(outcomes: DataFrame, wins_teams: DataFrame) -> DataFrame:
    """Each franchise's chance against an average team, per season, and how strong its opponents were.

    Games are summed up per pair of teams first, so that one task per season
    gets at most the square of the number of teams, however many games there are.
    """
    return season_pairings(outcomes, wins_teams).groupBy("year").applyInArrow(
        _rated, "year int, team string, games long, strength double, opponent_strength double")
