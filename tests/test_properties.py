"""Laws that hold for any input, checked on small generated tables (made up for the tests)."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from capledger.operators import contracts as cap
from capledger.operators import draft, marts
from capledger.sources import schemas
from tests import cases

TEAMS = ["Bears", "Commanders", "bears", None]
YEARS = ["2012", "2013", "2017", "2024", "2025", "TBD", "Total"]
POSITIONS = ["QB", "CB", "WR", "KR", "ZZ", None]

element = st.tuples(st.sampled_from(YEARS), st.sampled_from(TEAMS),
                    st.one_of(st.none(), st.floats(0.0, 0.5, allow_nan=False), st.just(float("nan"))))
contract = st.tuples(st.sampled_from(["Ann", "Ben", "Cal"]), st.sampled_from([0, 1, 2, None]),
                     st.sampled_from(POSITIONS), st.one_of(st.none(), st.lists(element, max_size=4)))

SETTINGS = settings(max_examples=6, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _contracts(spark, drawn, start=0):
    rows = []
    for i, (player, otc, pos, elements) in enumerate(drawn):
        cols = None if elements is None else [(y, t, None, None, c) for y, t, c in elements]
        rows.append((start + i, player, pos, "Bears", True, 2017, 1, 1.0, 1.0, 1.0, 0.1, None,
                     otc, cols, None))
    return spark.createDataFrame(rows, schemas.CONTRACTS)


def _rows(df):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else
                         (round(v, 12) if isinstance(v, float) else v) for v in r)
                   for r in df.collect()), key=str)


@SETTINGS
@given(st.lists(contract, min_size=1, max_size=8))
def test_allocation_plus_residual_is_whole_cap(spark, drawn):
    alloc = cap.cap_allocation(_contracts(spark, drawn), cases.contract_positions(spark))
    totals = defaultdict(float)
    for r in alloc.where(F.col("team").isNotNull()).collect():
        if r.cap_pct_team is not None:
            totals[(r.year, r.team)] += r.cap_pct_team
    for key, total in totals.items():
        assert math.isclose(total, 1.0, abs_tol=1e-9), (key, total)


@SETTINGS
@given(st.lists(contract, min_size=1, max_size=8))
def test_republished_contracts_and_partitioning_change_nothing(spark, drawn):
    positions = cases.contract_positions(spark)
    once = _contracts(spark, drawn)
    twice = once.unionByName(_contracts(spark, drawn, start=100)).repartition(3)
    assert _rows(cap.cap_allocation(once, positions)) == _rows(cap.cap_allocation(twice, positions))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([2013, 2017, 2024]), st.one_of(st.none(), st.integers(1, 300)),
                          st.sampled_from(["WAS", "CHI", "UNK"]), st.sampled_from(["QB", "T", "CB", "XX"])),
                min_size=1, max_size=12))
def test_draft_shares_sum_to_one(spark, picks):
    rows = [(s, 1, p, t, None, "P", pos, None, None, None) for s, p, t, pos in picks]
    df = spark.createDataFrame(rows, schemas.DRAFT_PICKS)
    chart = draft.pick_value_chart(cases.chart_pages(
        spark, [(1, cases.chart_page({p: f"{3000 - 10 * p:,}" for p in range(1, 201)}))]))
    valued = draft.valued_draft_picks(df, chart, cases.draft_teams(spark), cases.draft_positions(spark))
    shares = draft.draft_capital_shares(valued, franchise_bound=2).collect()
    league, team = defaultdict(float), defaultdict(float)
    for r in shares:
        league[r.year] += r.draft_pct_lg
        if r.TeamID is not None:
            team[(r.year, r.TeamID)] += r.draft_pct_team
        else:
            assert r.draft_pct_team is None
    assert all(math.isclose(v, 1.0, abs_tol=1e-12) for v in league.values())
    assert all(math.isclose(v, 1.0, abs_tol=1e-12) for v in team.values())


@SETTINGS
@given(st.lists(contract, min_size=1, max_size=8))
def test_wide_table_rows_sum_to_one(spark, drawn):
    alloc = cap.cap_allocation(_contracts(spark, drawn), cases.contract_positions(spark))
    for r in marts.team_cap_share_wide(alloc).collect():
        assert math.isclose(sum(v for k, v in r.asDict().items() if k.startswith("cap_")), 1.0,
                            abs_tol=1e-9)


game = st.tuples(st.sampled_from([2012, 2013, 2020, 2024, 2025]), st.sampled_from(["REG", "reg", "WC"]),
                 st.sampled_from(["WAS", "CHI", "CLE", "TIE", "XXX"]),
                 st.sampled_from(["WAS", "CHI", "DET"]),
                 st.one_of(st.none(), st.integers(-3, 3)))


@SETTINGS
@given(st.lists(game, min_size=1, max_size=15))
def test_win_table_matches_brute_force(spark, games):
    from capledger.operators import outcomes

    rows = [(f"g{i}", s, t, 1, None, h, a, None, None, r, 0, None)
            for i, (s, t, h, a, r) in enumerate(games)]
    df = spark.createDataFrame(rows, schemas.SCHEDULES)
    got = sorted(((r.year, r.Team, round(r.win_pct, 12)) for r in outcomes.win_pct_season(
        outcomes.game_outcomes(df), cases.wins_teams(spark)).collect()), key=str)
    counts = defaultdict(lambda: [0, 0, 0])
    for s, t, h, a, r in games:
        if not (2013 <= s <= 2024 and t == "REG"):
            continue
        if r is not None and r > 0:
            counts[(h, s)][0] += 1
            counts[(a, s)][1] += 1
        elif r is not None and r < 0:
            counts[(a, s)][0] += 1
            counts[(h, s)][1] += 1
        else:
            counts[(h, s)][2] += 1
            counts[(a, s)][2] += 1
    names = {"WAS": "Commanders", "CHI": "Bears", "CLE": "Browns", "DET": "Lions"}
    want = sorted(((s, names.get(team), round((w + 0.5 * t) / (w + l + t), 12))
                   for (team, s), (w, l, t) in counts.items() if team != "TIE" and w + l >= 1), key=str)
    assert got == want
