"""The study's model, its validation and intervals, and team strength, on small made-up seasons."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from capledger.operators import ratings, study
from capledger.plans import jobs, queries
from tests.conftest import data_dir

FEATURES = study.study_features()
COLUMNS = ["year", "team", "win_pct", *FEATURES]


def analysis(spark, rows):
    kinds = ["int", "string", *["double"] * (len(COLUMNS) - 2)]
    return spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in zip(COLUMNS, kinds)))


def made_up(teams=12, years=6, seed=1, dependent=False):
    random = np.random.default_rng(seed)
    rows = []
    for year in range(2013, 2013 + years):
        for team in range(teams):
            shares = random.random(len(FEATURES)) * random.choice([0.001, 0.2], len(FEATURES))
            shares[-1] = 0.0 if dependent else shares[-1]
            shares[3] = shares[4] + 2 * shares[5] if dependent else shares[3]
            rows.append((year, f"T{team}", float(random.random()), *map(float, shares)))
    return rows


def design(rows):
    return np.array([[1.0, *row[3:]] for row in rows]), np.array([row[2] for row in rows])


def test_model_with_standard_errors(spark):
    rows = made_up()
    x, y = design(rows)
    found = study.study_model(analysis(spark, [*rows, rows[0]]).repartition(5)).collect()
    x, y = np.vstack([x, x[:1]]), np.append(y, y[0])
    expected = np.linalg.pinv(x) @ y
    lost = ((x @ expected - y) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * lost / (len(y) - 23))
    assert [row.term for row in found] == ["intercept", *FEATURES]
    assert np.allclose([row.coefficient for row in found], expected, rtol=1e-8)
    assert np.allclose([row.std_error for row in found], errors, rtol=1e-8)
    assert {row.n_rows for row in found} == {len(y)}
    assert math.isclose(found[0].r2, 1 - lost / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)


def test_dependent_features_give_the_shortest_solution(spark):
    rows = made_up(dependent=True)
    x, y = design(rows)
    found = study.study_model(analysis(spark, rows).repartition(4)).collect()
    assert np.allclose([row.coefficient for row in found], np.linalg.pinv(x, rcond=1e-12) @ y, rtol=1e-7, atol=1e-10)
    assert {row.std_error for row in found} == {None}


def test_few_equal_and_no_rows(spark):
    rows = made_up(teams=3, years=2)
    x, y = design(rows)
    few = study.study_model(analysis(spark, rows)).collect()
    assert np.allclose([row.coefficient for row in few], np.linalg.pinv(x) @ y, rtol=1e-7, atol=1e-10)
    assert {(row.std_error, row.n_rows) for row in few} == {(None, 6)}
    equal = study.study_model(analysis(spark, [(*row[:2], 0.4, *row[3:]) for row in made_up()])).collect()
    assert {row.r2 for row in equal} == {None}
    assert {tuple(row)[1:] for row in study.study_model(analysis(spark, [])).collect()} == {(0.0, None, 0, None)}


def test_each_season_is_predicted_by_the_others(spark):
    rows = made_up()
    found = study.left_out_predictions(analysis(spark, rows))
    by_row = {(row.year, row.team): row for row in found.collect()}
    assert len(by_row) == len(rows)
    for year in range(2013, 2019):
        others = [row for row in rows if row[0] != year]
        x, y = design(others)
        fitted = np.linalg.pinv(x) @ y
        for row in (row for row in rows if row[0] == year):
            got = by_row[row[:2]]
            assert math.isclose(got.predicted, fitted @ np.array([1.0, *row[3:]]), rel_tol=1e-7)
            assert math.isclose(got.baseline, y.mean(), rel_tol=1e-9)
    errors = {row.year: row for row in study.prediction_errors(found).collect()}
    assert errors[None].rows == len(rows) and sorted(year for year in errors if year) == list(range(2013, 2019))
    squares = [(row.predicted - row.win_pct) ** 2 for row in by_row.values()]
    assert math.isclose(errors[None].rmse_predicted, math.sqrt(np.mean(squares)), rel_tol=1e-9)
    alone = study.left_out_predictions(analysis(spark, [row for row in rows if row[0] == 2013])).collect()
    assert {(row.predicted, row.baseline) for row in alone} == {(None, None)}
    assert study.left_out_predictions(analysis(spark, [])).collect() == []


def test_intervals_depend_on_the_seed_alone(spark):
    rows = made_up(teams=20)
    whole = study.coefficient_intervals(analysis(spark, rows).repartition(1), seed=3, resamples=300).collect()
    parts = study.coefficient_intervals(analysis(spark, rows[::-1]).repartition(7), seed=3, resamples=300).collect()
    assert np.allclose([row[1:] for row in whole], [row[1:] for row in parts], rtol=1e-6, atol=1e-9)
    assert all(row.lower < row.upper for row in whole)
    assert np.mean([row.lower < row.coefficient < row.upper for row in whole]) > 0.9
    other = study.coefficient_intervals(analysis(spark, rows), seed=4, resamples=300).collect()
    assert [row.lower for row in other] != [row.lower for row in whole]


def test_study_job_writes_table_and_model(spark, tmp_path):
    out = str(tmp_path)
    for _ in range(2):  # a rerun replaces the outputs
        model = jobs.resource_allocation_study(spark, data_dir("sf0.001"), out).collect()
    table = spark.read.parquet(f"{out}/analysis")
    assert table.count() == model[0].n_rows == queries.allocation_vs_wins(spark, data_dir("sf0.001")).count()
    drafts = queries.win_pct_vs_draft_capital(spark, data_dir("sf0.001")).where("season = year").select("year", "team", "draft_qb").distinct()
    wrong = table.join(drafts.withColumnRenamed("draft_qb", "expected"), ["year", "team"], "left").where(
        F.abs(F.col("draft_qb") - F.coalesce("expected", F.lit(0.0))) > 1e-12)
    assert wrong.isEmpty()


OUTCOMES = "game_id string, season int, week int, winning_team string, losing_team string, tie_team_1 string, tie_team_2 string"


def strengths(spark, games, names=()):
    rows = [(None, 2020, 1, "TIE", "TIE", a, b) if tie else (None, 2020, 1, a, b, None, None) for a, b, tie in games]
    sheet = spark.createDataFrame(list(names), "WinsTeamAbv string, Team string")
    return {row.team: row for row in ratings.team_strength_by_season(spark.createDataFrame(rows, OUTCOMES), sheet).collect()}


def test_one_game_between_two_teams(spark):
    """The winner's rating s solves s = 1 / (1 + exp(2 s)), worked out by halving the interval."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if middle < 1 / (1 + math.exp(2 * middle)) else (low, middle)
    found = strengths(spark, [("A", "B", False)])
    assert math.isclose(found["A"].strength, 1 / (1 + math.exp(-low)), rel_tol=1e-10)
    assert math.isclose(found["A"].strength + found["B"].strength, 1.0, rel_tol=1e-12)
    assert found["A"].opponent_strength == found["B"].strength and found["A"].games == 1


def test_ties_former_names_and_games_against_oneself(spark):
    found = strengths(spark, [("A", "B", True), ("OLD", "NEW", False), ("B", "OLD", True), ("NEW", "A", True)],
                      [("OLD", "Club"), ("NEW", "Club")])
    assert {name: (row.games, round(row.strength, 12)) for name, row in found.items()} == {"A": (2, 0.5), "B": (2, 0.5), "Club": (2, 0.5)}


@pytest.mark.parametrize("repeats", [1, 500])
def test_ratings_maximise_the_likelihood(repeats):
    random = np.random.default_rng(2)
    games = np.triu(random.integers(0, 4, (9, 9)), 1) * repeats
    points = np.triu(random.integers(0, 9, (9, 9)) / 8 * games, 1)
    points = points + np.tril((games - points).T, -1)
    games = games + games.T
    found = ratings.fit_ratings(games.astype(float), points)
    chance = 1 / (1 + np.exp(found - found[:, None]))
    assert np.abs((points - games * chance).sum(axis=1) - found).max() < 1e-8 * repeats
    assert abs(found.sum()) < 1e-10
