"""Hand-worked cases: unmatched players, published deals, feed defects, charts in force, spending shifts, tied games."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from capledger.operators import defects, draft, matching, outcomes, shifts, stats
from capledger.sources import schemas
from tests import cases


def contract(number, player, position, player_id, day=1, value=1.0):
    return (number, player, position, "Bears", True, 2017, 1, value, 1.0, None, 0.1, None, player_id, None, dt.datetime(2020, 1, day))


def test_placeholder_players(spark):
    known = [contract(1, "Al Poe", "QB", 11), contract(2, "Bo Ray", "QB", 12), contract(3, "BO RAY", "CB", 13), contract(4, "Cy Fox", "WR", 14),
             contract(5, "Cy Fox", "WR", 15), contract(6, "C. Fox", "QB", 15), contract(7, "Al Poe", "QB", 11)]
    unmatched = [contract(20, " al poe ", "ZZ", 0), contract(21, "Bo Ray", "QB", None), contract(22, "bo ray", "WR", 0), contract(23, "Cy Fox", "WR", 0),
                 contract(24, "Cy Fox", "QB", 0), contract(25, "Ál Poe", "QB", 0), contract(26, "Bo Ray", None, 0)]
    found = matching.placeholder_player_matches(spark.createDataFrame([*known, *unmatched], schemas.CONTRACTS), cases.contract_positions(spark))
    assert sorted(map(tuple, found.collect())) == [
        (20, 1, "name", 11), (21, 2, "name_position", 12), (22, 2, "ambiguous", None), (23, 2, "ambiguous", None),
        (24, 2, "name_position", 15), (25, 0, "none", None), (26, 2, "ambiguous", None)]


def test_latest_publication_of_each_deal(spark):
    rows = spark.createDataFrame([contract(1, "A", "QB", 1, day=1), contract(2, "A", "QB", 1, day=3, value=2.0), contract(3, "A", "QB", 1, day=3),
                                  contract(4, "A", "QB", 1), contract(5, "A", "QB", 1), contract(6, "A", "QB", 1, day=2)], schemas.CONTRACTS)
    deals = spark.createDataFrame([(1, 70), (2, 70), (3, 70), (4, None), (6, 71), (99, 70)], schemas.CONTRACT_DEALS)
    latest = matching.contract_latest(rows, deals)
    assert sorted((row.contract_id, row.deal_id) for row in latest.collect()) == [(3, 70), (4, None), (5, None), (6, 71)]
    assert sorted(matching.contract_latest(latest.drop("deal_id"), deals).collect()) == sorted(latest.collect())


def test_one_row_for_each_defect(spark):
    years = spark.createDataFrame([("2017", 0.1), ("TBD", 0.1), (None, None), ("2017", None), ("2011", None), ("99999999999", None)],
                                  "year string, cap_percent double")
    assert sorted(map(tuple, defects.defect_counts(defects.contract_year_defects(years)).collect()), key=str) == [
        ("cap_missing", 2017, 1), ("year_not_number", None, 2)]

    def game(name, kind, result, home, away, day):
        return (name, 2017, kind, 1, None, "A", "B", home, away, result, 0, dt.datetime(2020, 1, day))

    games = spark.createDataFrame([game("a", "REG", 3, 10, 7, 1), game("b", "REG", None, 10, 7, 1), game("c", "REG", 2, 10, 7, 1),
                                   game("c", "reg", 3, 10, 7, 2), game("d", "REG", None, None, 7, 1), game("e", "WC", 1, 10, 7, 1)], schemas.SCHEDULES)
    assert sorted(map(tuple, defects.defect_counts(defects.game_defects(games)).collect())) == [
        ("game_superseded", 2017, 1), ("result_missing", 2017, 1), ("result_wrong", 2017, 1)]

    pick = (2017, 1, None, "A", None, "P", "QB", None, None, None)
    picks = spark.createDataFrame([pick, pick, pick, (2017, 1, 1, *pick[3:]), (2012, *pick[1:]), (2012, *pick[1:])], schemas.DRAFT_PICKS)
    assert list(map(tuple, defects.defect_counts(defects.pick_defects(picks)).collect())) == [("pick_repeated", 2017, 2)]


def test_chart_in_force(spark):
    full = cases.chart_page({pick: str(1000 - pick) for pick in range(1, 257)})
    day = lambda number: dt.datetime(2020, 1, number)
    pages = spark.createDataFrame([(1, "u", day(20), full), (2, "u", day(5), full), (3, "u", day(5), full), (4, "u", day(6), "<table></table>"),
                                   (5, "u", day(7), full)], schemas.CHART_PAGES)
    picks = spark.createDataFrame([(year, 1, 1, "A", None, "P", "QB", None, None, day(number)) for year, number in
                                   ((2013, 5), (2014, 9), (2014, 7), (2015, 8), (2012, 1))], schemas.DRAFT_PICKS)
    assert draft.charts_in_force(picks, pages) == {2013: 1, 2014: 2, 2015: 5}
    assert draft.charts_in_force(picks.limit(0), pages) == {}
    assert set(draft.charts_in_force(picks, pages.limit(0)).values()) == {1}


def test_spending_shifts(spark):
    jump = [(2013 + i, 1, "QB", 0.1 if i < 4 else 0.3) for i in range(8)]
    flat = [(2013 + i, 1, "WR", 0.2) for i in range(8)]
    late = [(2019, 1, "K", 0.01), (2020, 1, "K", 0.01)]  # zero before
    short = [(2013, 2, "QB", 0.1), (2014, 2, "QB", 0.3), (2014, 2, "P", None)]
    rows = spark.createDataFrame([*jump, *flat, *late, *short], "year int, TeamID int, position string, cap_pct_team double")
    found = {(row.TeamID, row.position): row for row in shifts.cap_spending_shifts(rows).collect()}
    assert {key: (row.years, row.shift_year) for key, row in found.items()} == {
        (1, "QB"): (8, 2017), (1, "WR"): (8, None), (1, "K"): (8, 2019), (2, "QB"): (2, None)}
    best = found[1, "QB"]
    assert [round(value, 12) for value in (best.mean_before, best.mean_after, best.explained)] == [0.1, 0.3, 1.0]


def test_result_counts_with_a_tie_and_a_missing_team(spark):
    games = [("a", "X", "Y", 7), ("b", "Y", "X", 0), ("c", "X", None, 3), ("d", None, "Y", None), ("e", "X", "Y", -1)]
    rows = spark.createDataFrame([(name, 2017, "REG", 1, None, home, away, None, None, result, 0, None) for name, home, away, result in games], schemas.SCHEDULES)
    counts = outcomes.team_result_counts(outcomes.game_outcomes(rows)).select("outcome", "team", "season", F.col("games"))
    assert sorted(map(tuple, counts.collect())) == [
        ("losses", "X", 2017, 1), ("losses", "Y", 2017, 1), ("tie_1", "Y", 2017, 1), ("tie_2", "X", 2017, 1), ("tie_2", "Y", 2017, 1),
        ("wins", "X", 2017, 2), ("wins", "Y", 2017, 1)]


def test_smoothed_values_never_rise(spark):
    # Made up: picks 3 and 4 are worth 280 and 300, so both become 290, which is still above the 251 of pick 5.
    values = {pick: 256 - pick for pick in range(1, 257)} | {1: 400, 2: 300, 3: 280, 4: 300}
    pages = cases.chart_pages(spark, [(1, cases.chart_page({pick: str(value) for pick, value in values.items()})), (2, cases.chart_page({1: "9999"}))])
    found = {row.pick: row for row in draft.smoothed_pick_values(pages).collect()}
    assert len(found) == 256 and {row.pages for row in found.values()} == {1}
    assert [found[pick].smooth_val for pick in range(1, 7)] == [400, 300, 290, 290, 251, 250]
    assert draft.smoothed_pick_values(pages.limit(0)).collect() == []


def test_cap_concentration(spark):
    rows = [(2017, "A", 1, 0.1), (2017, "A", 1, 0.1), (2017, "A", 2, 0.2), (2017, "A", 3, 0.6), (2017, "A", 0, 0.5), (2017, "A", None, 0.1),
            (2017, "B", 4, 0.3), (2017, "C", 5, 0.0), (2017, None, 6, 0.1), (2017, "D", 7, None)]
    found = stats.cap_concentration(spark.createDataFrame(rows, "year int, team string, otc_id long, cap_pct_team double"))
    by_team = {row.team: (row.players, row.gini if row.gini is None else round(row.gini, 12)) for row in found.collect()}
    # Shares 0.2, 0.2 and 0.6: (-2 * 0.2 + 0 * 0.2 + 2 * 0.6) / (3 * 1.0).
    assert by_team == {"A": (3, round(0.8 / 3, 12)), "B": (1, 0.0), "C": (1, None)}
