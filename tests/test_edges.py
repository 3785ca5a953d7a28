"""Edge cases stated by the input descriptions, checked on the shared tables and small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from capledger.operators import draft, outcomes
from capledger.plans import queries
from tests import cases
from tests.conftest import data_dir


def test_lookup_sheet_check_counts(spark):
    got = {r.sheet: (r.rows, r.duplicate_keys, r.null_targets)
           for r in queries.lookup_sheet_check(spark, data_dir("sf0.01")).collect()}
    # contract_positions lists CB twice and KR without a group; the other sheets are clean.
    assert got["contract_positions"] == (25, 1, 1)
    assert got["draft_positions"] == (22, 0, 0)
    assert got["draft_teams"][1:] == (0, 0) and got["wins_teams"][1:] == (0, 0)


def test_pick_listed_twice_gives_two_rows(spark):
    values = {p: f"{1000 - p}" for p in range(1, 257)}
    page = cases.chart_page(values).replace("<td>2</td>", "<td>1</td>", 1)
    pages = cases.chart_pages(spark, [(1, page)])
    chart = draft.pick_value_chart(pages).collect()
    assert sum(1 for r in chart if r.pick == 1) == 2 and len(chart) == 256
    check = draft.chart_page_check(pages).first()
    assert (check.chart_rows, check.complete) == (256, False)


def test_postseason_placeholders_count_like_abbreviations(spark):
    rows = [("p1", 2017, "WC", 19, None, "TBD", "CHI", None, None, -3, 0, None),
            ("p2", 2017, "DIV", 20, None, "TBD", "WAS", None, None, None, 0, None),
            ("p3", 2017, "SB", 22, None, "WAS", "CHI", None, None, 7, 0, None)]
    games = spark.createDataFrame(rows, cases.schedules(spark).schema)
    labelled = outcomes.game_outcomes(games, game_types=["WC", "DIV", "CON", "SB"])
    table = sorted(((r.Team, r.win_pct) for r in
                    outcomes.win_pct_season(labelled, cases.wins_teams(spark)).collect()), key=str)
    # TBD lost one game and tied one: it is kept, unnamed.
    assert table == sorted([(None, 0.25), ("Bears", 0.5), ("Commanders", 0.75)], key=str)


def test_regular_season_filter_is_exact(spark):
    games = outcomes.game_outcomes(cases.schedules(spark)).collect()
    assert {r.game_id for r in games} == {"g1", "g2", "g3", "g4", "g5"}
    g5 = [r for r in games if r.game_id == "g5"][0]
    assert (g5.winning_team, g5.losing_team, g5.tie_team_1, g5.tie_team_2) == ("TIE", "TIE", "DET", "CHI")


def test_unmapped_codes_include_null_and_case_variants(spark):
    report = queries.unmapped_codes_report(spark, data_dir("odd"))
    sources = {r.source for r in report.select("source").distinct().collect()}
    assert sources <= {"contract_position", "draft_position", "draft_team", "wins_team", "cap_team"}
    positions = {r.code for r in report.where(F.col("source") == "contract_position").collect()}
    assert None in positions and "KR" in positions


def test_latest_games_is_idempotent(spark):
    from capledger.operators.schedules import schedules_latest
    from capledger.sources.readers import read_schedules

    once = schedules_latest(read_schedules(spark, data_dir("odd")))
    twice = schedules_latest(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == once.select("game_id").distinct().count()
