"""Hand-worked cases: the cap branch, draft shares, marts and win percentages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from capledger.operators import contracts as cap
from capledger.operators import draft, marts, outcomes
from tests import cases


def _approx(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _same(rows, expected):
    got = sorted([tuple(r) for r in rows], key=str)
    want = sorted(expected, key=str)
    assert len(got) == len(want), (got, want)
    for g, w in zip(sorted(got, key=lambda r: [str(x) for x in r[:4]]),
                    sorted(want, key=lambda r: [str(x) for x in r[:4]])):
        assert all(_approx(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module")
def allocation(spark):
    return cap.cap_allocation(cases.contracts(spark), cases.contract_positions(spark))


def test_cap_allocation(allocation):
    rows = allocation.select("player", "year", "team", "position", "num_positions",
                             "cap_pct_team").collect()
    r = "vet_deadcap_other_alloc"
    _same(rows, [
        ("Ada", 2017, "Commanders", "QB", 1, 0.10),
        ("Bo", 2017, "Commanders", "DB", 2, 0.03),
        ("Bo", 2017, "Commanders", "WR", 2, 0.03),
        ("Cy", 2017, "Bears", None, 1, 0.20),
        ("Di", 2017, "Bears", "QB", 1, 0.90),
        ("Di", 2018, "Bears", "QB", 0, None),
        (r, 2017, "Commanders", "VDU", 1, 0.84),
        (r, 2017, "Bears", "VDU", 1, -0.10),
        (r, 2018, "Bears", "VDU", 1, 1.00),
    ])
    lg = allocation.where(F.col("cap_pct_team").isNotNull()).select(
        (F.abs(F.col("cap_pct_lg") * 32 - F.col("cap_pct_team")) < 1e-15).alias("ok")).collect()
    assert all(x.ok for x in lg)
    assert allocation.where(F.col("cap_pct_team").isNull()).select("cap_pct_lg").first()[0] is None


def test_audit_order(spark):
    audit = cap.contracts_missing_history(cases.contracts(spark)).collect()
    assert [r.player for r in audit] == ["Gus", "Ed"]


def test_odd_contract_rows(spark):
    positions = cases.contract_positions(spark)
    odd = cases.odd_contracts(spark)
    with_history = {r.contract_id: r.n_cols for r in cap.contracts_with_history(odd).collect()}
    assert with_history == {10: 0, 11: 1, 12: 6, 13: 2}
    years = cap.contract_years(odd).collect()
    assert {(r.contract_id, r.idx) for r in years} == {
        (12, 0), (12, 1), (12, 2), (12, 3), (12, 4), (12, 5), (13, 0), (13, 1)}
    nan_row = [r for r in years if r.contract_id == 12 and r.idx == 2][0]
    assert nan_row.cap_percent is None
    clean = cap.clean_contract_years(cap.contract_years(odd), positions).collect()
    got = sorted(((r.player, r.year, r.team, r.position, r.cap_percent) for r in clean), key=str)
    # 'TBD' and ' 2017' drop; '+2017' parses; 2016 and 2013 renames apply; 'qb' is unmapped;
    # Kim's repeated element collapses to one row.
    assert got == sorted([
        ("Jo", 2017, "bears", None, None), ("Jo", 2017, None, None, 0.4),
        ("Jo", 2013, "Sentinels", None, 0.2), ("Jo", 2016, "Sentinels", None, 0.1),
        ("Kim", 2017, "Bears", None, 0.25)], key=str)
    split = {(r.player, r.year, r.team): (r.num_positions, r.cap_percent_std)
             for r in cap.split_cap_share(
                 cap.clean_contract_years(cap.contract_years(odd), positions)).collect()}
    assert split[("Jo", 2017, None)] == (1, 0.4)
    assert split[("Jo", 2017, "bears")] == (1, None)
    assert split[("Kim", 2017, "Bears")] == (None, None)
    residual = {(r.year, r.team): r.residual
                for r in cap.residual_cap(cap.clean_contract_years(cap.contract_years(odd),
                                                                   positions)).collect()}
    assert residual == {(2017, "bears"): 1.0, (2013, "Sentinels"): 0.8,
                        (2016, "Sentinels"): 0.9, (2017, "Bears"): 1.0}
    audit = [r.contract_id for r in cap.contracts_missing_history(odd).collect()]
    assert audit == []


@pytest.fixture(scope="module")
def draft_side(spark):
    page = cases.chart_page({1: "3,000", 2: "810"})
    chart = draft.pick_value_chart(cases.chart_pages(spark, [(1, page)]))
    valued = draft.valued_draft_picks(cases.draft_picks(spark), chart, cases.draft_teams(spark),
                                      cases.draft_positions(spark))
    return draft.draft_capital_shares(valued, franchise_bound=2)


def test_draft_shares(draft_side):
    rows = draft_side.select("year", "pick", "fs_val", "position", "draft_pct_lg",
                             "draft_pct_team").collect()
    _same(rows, [
        (2017, 1, 3000.0, "QB", 0.75, 3000 / 3190),
        (2017, 2, 810.0, "OL", 0.2025, 1.0),
        (2017, 300, 190.0, "DB", 0.0475, 190 / 3190),
    ])


def test_league_and_team_marts(spark, draft_side, allocation):
    league = marts.capital_by_position_year(draft_side, allocation).collect()
    _same(league, [
        (2017, "DB", 0.0475, 0.03, 0.03 / 32),
        (2017, "OL", 0.2025, None, None),
        (2017, "QB", 0.75, 1.0, 1.0 / 32),
    ])
    team = marts.capital_by_position_team_year(draft_side, allocation,
                                                cases.draft_teams(spark))
    rows = team.select("year", "position", "draft_pct_lg", "draft_pct_team", "team",
                       "cap_pct_team").collect()
    _same(rows, [
        (2017, "DB", 0.0475, 190 / 3190, "Commanders", 0.03),
        (2017, "OL", 0.2025, 1.0, None, None),
        (2017, "QB", 0.75, 3000 / 3190, "Commanders", 0.10),
        (2017, "QB", 0.0, 0.0, "Bears", 0.90),
        (2017, "VDU", 0.0, 0.0, "Commanders", 0.84),
        (2017, "VDU", 0.0, 0.0, "Bears", -0.10),
        (2017, "WR", 0.0, 0.0, "Commanders", 0.03),
        (2018, "QB", 0.0, 0.0, "Bears", 0.0),
        (2018, "VDU", 0.0, 0.0, "Bears", 1.0),
    ])
    focus = marts.cap_focus_breakdown(team).select("team", "cap_pct_team", "cap_total",
                                                   "cap_other").collect()
    assert [r.team for r in focus] == ["Bears", "Commanders"]
    for got, want in zip(focus, [("Bears", -0.10, 0.80, 0.90), ("Commanders", 0.84, 1.0, 0.16)]):
        assert all(_approx(a, b) for a, b in zip(tuple(got), want))
    full = marts.capital_by_position_year_full(draft_side, allocation).collect()
    assert {(r.position, r.draft_pct_lg is None) for r in full if r.year == 2017} == {
        ("DB", False), ("OL", False), ("QB", False), ("WR", True), ("VDU", True)}


def test_win_pct(spark):
    games = outcomes.game_outcomes(cases.schedules(spark))
    table = {r.Team: r.win_pct for r in outcomes.win_pct_season(games, cases.wins_teams(spark))
             .collect()}
    assert table == pytest.approx({"Commanders": 2.5 / 3, "Bears": 0.375, "Browns": 0.25})
    records = {r.team: (r.wins, r.losses, r.ties, r.games) for r in
               outcomes.team_season_records(games, cases.wins_teams(spark)).collect()}
    assert records["DET"] == (0, 0, 1, 1)
    played = outcomes.game_outcomes(cases.schedules(spark), drop_unplayed=True)
    table = {r.Team: r.win_pct for r in outcomes.win_pct_season(played, cases.wins_teams(spark))
             .collect()}
    assert table == pytest.approx({"Commanders": 2.5 / 3, "Bears": 1 / 3, "Browns": 0.25})
