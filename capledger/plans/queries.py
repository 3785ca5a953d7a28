"""One function per published result: ``f(spark, root) -> DataFrame``.

``root`` is a folder holding one Parquet table per input (``contracts``,
``draft_picks``, ``schedules``, ``chart_pages`` and the four lookup
sheets). Each function reads only what it needs and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from capledger.config import DEFAULT, AllocationConfig
from capledger.operators import contracts as cap
from capledger.operators import draft, marts, matching, outcomes, quality, ratings, schedules, shifts, stats, study
from capledger.plans.inputs import Inputs
from capledger.session import case_sensitive, saved


# Cap branch --------------------------------------------------------------

def contracts_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Contracts that carry a yearly cap history, with the history's length."""
    return cap.contracts_with_history(Inputs(spark, root).contracts)


def contract_years(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's history flattened to one row per element, summaries dropped."""
    return Inputs(spark, root).contract_years


def clean_contract_years(spark: SparkSession, root: str) -> DataFrame:
    """History rows of the study's seasons with current names and position groups."""
    return Inputs(spark, root).clean_years


def split_cap_share(spark: SparkSession, root: str) -> DataFrame:
    """Each player-year's cap charge divided over its charged rows."""
    return Inputs(spark, root).split


def residual_cap(spark: SparkSession, root: str) -> DataFrame:
    """Per team-year, the share of cap no listed player accounts for."""
    return Inputs(spark, root).residual


def cap_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Player-level cap allocation with residual rows and league-scaled shares."""
    return Inputs(spark, root).allocation


def contracts_missing_history(spark: SparkSession, root: str) -> DataFrame:
    """Recent contracts without cap history, by guaranteed money (audit list)."""
    return cap.contracts_missing_history(Inputs(spark, root).contracts_all)


def split_player_years(spark: SparkSession, root: str) -> DataFrame:
    """Player-years whose cap charge is divided over several rows."""
    inp = Inputs(spark, root)
    return cap.split_player_years(cap.named_contract_years(inp.contract_years, inp.lookups.contract_positions))


def placeholder_player_matches(spark: SparkSession, root: str) -> DataFrame:
    """The known player that each contract with a placeholder or missing player id belongs to."""
    inp = Inputs(spark, root)
    return matching.placeholder_player_matches(inp.contracts, inp.lookups.contract_positions)


def contract_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest publication of each signed deal."""
    inp = Inputs(spark, root)
    return matching.contract_latest(inp.contracts_all, inp.contract_deals)


# Draft branch ------------------------------------------------------------

def html_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the first HTML table of every fetched page."""
    return draft.html_table_extract(Inputs(spark, root).chart_pages)


def pick_value_chart(spark: SparkSession, root: str, page_id: int | None = None) -> DataFrame:
    """The pick value chart of one page (page 1, the standard chart, by default)."""
    inp = Inputs(spark, root)
    return draft.pick_value_chart(inp.chart_pages, page_id, inp.cfg)


def pick_value_charts_all(spark: SparkSession, root: str) -> DataFrame:
    """The pick value chart of every fetched page."""
    return draft.pick_value_charts_all(Inputs(spark, root).chart_pages)


def chart_page_check(spark: SparkSession, root: str) -> DataFrame:
    """Pages without a table or without a complete chart."""
    return draft.chart_page_check(Inputs(spark, root).chart_pages)


def chart_revision_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far chart revisions disagree on each pick's value."""
    return draft.chart_revision_spread(draft.pick_value_charts_all(Inputs(spark, root).chart_pages))


def smoothed_pick_values(spark: SparkSession, root: str) -> DataFrame:
    """The mean value of each pick over all complete charts, smoothed to fall with the pick number."""
    return draft.smoothed_pick_values(Inputs(spark, root).chart_pages)


def valued_draft_picks(spark: SparkSession, root: str) -> DataFrame:
    """Draft picks with chart value, franchise and position group."""
    return Inputs(spark, root).valued_picks


def draft_capital_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each pick's share of league and franchise draft value in its year."""
    return Inputs(spark, root).draft_shares


def draft_value_by_year(spark: SparkSession, root: str) -> DataFrame:
    """League draft value per year."""
    return draft.draft_value_by_year(Inputs(spark, root).valued_picks)


def draft_value_by_team_year(spark: SparkSession, root: str) -> DataFrame:
    """Franchise draft value per year."""
    return draft.draft_value_by_team_year(Inputs(spark, root).valued_picks)


def draft_value_by_position_year(spark: SparkSession, root: str) -> DataFrame:
    """Chart points drafted per position group and year."""
    return draft.draft_value_by_position_year(Inputs(spark, root).valued_picks)


def default_valued_picks(spark: SparkSession, root: str) -> DataFrame:
    """Picks valued at the default because the chart lacks them."""
    inp = Inputs(spark, root)
    lk = inp.lookups
    return draft.default_valued_picks(inp.draft_picks, inp.chart, lk.draft_teams,
                                      lk.draft_positions, inp.cfg)


def draft_capital_by_period_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each franchise's share of draft capital by the chart of its time and by today's."""
    inp = Inputs(spark, root)
    in_force = draft.charts_in_force(inp.draft_picks, inp.chart_pages, inp.cfg)
    return draft.draft_capital_by_period_chart(inp.valued_picks, in_force, inp.chart_pages, inp.cfg)


# Games -------------------------------------------------------------------

def game_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Winner, loser or tied teams of each regular-season game row."""
    return outcomes.game_outcomes(Inputs(spark, root).schedules)


def team_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games per outcome column, team and season."""
    return outcomes.team_result_counts(outcomes.game_outcomes(Inputs(spark, root).schedules))


def _win_table(spark: SparkSession, root: str, cfg: AllocationConfig = DEFAULT, *,
               game_types=None, drop_unplayed: bool = False, latest: bool = False) -> DataFrame:
    inp = Inputs(spark, root, cfg)
    games = schedules.schedules_latest(inp.schedules) if latest else inp.schedules
    labelled = outcomes.game_outcomes(games, cfg, game_types, drop_unplayed)
    return outcomes.win_pct_season(labelled, inp.lookups.wins_teams, cfg)


def win_pct_season(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season win percentage per abbreviation and season, ties half."""
    return _win_table(spark, root)


def win_pct_played_only(spark: SparkSession, root: str) -> DataFrame:
    """Win percentage ignoring games without a result."""
    return _win_table(spark, root, drop_unplayed=True)


def win_pct_postseason(spark: SparkSession, root: str) -> DataFrame:
    """Postseason win percentage per abbreviation and season."""
    return _win_table(spark, root, game_types=DEFAULT.postseason_types)


def win_pct_season_latest(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season win percentage over the latest version of each game."""
    return _win_table(spark, root, latest=True)


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses, ties and games per abbreviation and season.

    The columns ``team`` and ``Team`` differ in letter case only, so the result
    belongs to a case-sensitive session; from any other it couldn't be written.
    Reading such files takes ``spark.sql.caseSensitive`` as well.
    """
    inp = Inputs(case_sensitive(spark), root)
    return outcomes.team_season_records(outcomes.game_outcomes(inp.schedules),
                                        inp.lookups.wins_teams)


def schedules_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest published row of each game."""
    return schedules.schedules_latest(Inputs(spark, root).schedules)


def team_strength_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Each franchise's strength per season by whom it beat, with that of its opponents."""
    inp = Inputs(spark, root)
    return ratings.team_strength_by_season(outcomes.game_outcomes(inp.schedules), inp.lookups.wins_teams)


# Marts -------------------------------------------------------------------

def capital_by_position_year(spark: SparkSession, root: str) -> DataFrame:
    """League mart: draft and cap shares per year and drafted position."""
    inp = Inputs(spark, root)
    return marts.capital_by_position_year(inp.position_shares, inp.allocation)


def capital_by_position_year_full(spark: SparkSession, root: str) -> DataFrame:
    """League mart keeping cap-only positions and the residual."""
    inp = Inputs(spark, root)
    return marts.capital_by_position_year_full(inp.position_shares, inp.allocation)


def capital_by_position_team_year(spark: SparkSession, root: str) -> DataFrame:
    """Team mart: draft and cap shares per year, position and franchise."""
    inp = Inputs(spark, root)
    return marts.capital_by_position_team_year(inp.position_shares, inp.allocation,
                                               inp.lookups.draft_teams)


def capital_by_position_team_year_with_id(spark: SparkSession, root: str) -> DataFrame:
    """Team mart with the franchise number kept."""
    inp = Inputs(spark, root)
    return marts.capital_by_position_team_year_with_id(inp.position_shares, inp.allocation,
                                                       inp.lookups.draft_teams)


def cap_share_by_franchise_id(spark: SparkSession, root: str) -> DataFrame:
    """Team mart by franchise number, with former and lower-case cap names under their franchise."""
    inp = Inputs(spark, root)
    return marts.cap_share_by_franchise_id(inp.position_shares, inp.franchise_allocation)


def cap_spending_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The season in which each franchise changed most what it spends on a position."""
    # The yearly shares are few and used several times.
    return shifts.cap_spending_shifts(saved(marts.franchise_cap_shares(Inputs(spark, root).franchise_allocation)))


def cap_focus_breakdown(spark: SparkSession, root: str, year: int | None = None,
                        position: str | None = None) -> DataFrame:
    """One year's and position's cap share per team against its other positions."""
    year = DEFAULT.focus_year if year is None else year
    inp = Inputs(spark, root, replace(DEFAULT, first_year=year, last_year=year))  # reads that season only
    mart = marts.capital_by_position_team_year(inp.position_shares, inp.allocation, inp.lookups.draft_teams)
    return marts.cap_focus_breakdown(mart, year, position)


def cap_focus_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Every team mart row against its team-year cap total."""
    return marts.cap_focus_all_years(capital_by_position_team_year(spark, root))


def team_cap_share_wide(spark: SparkSession, root: str) -> DataFrame:
    """Cap share of every position group per team-year, side by side."""
    return marts.team_cap_share_wide(Inputs(spark, root).allocation)


def win_pct_vs_draft_capital(spark: SparkSession, root: str) -> DataFrame:
    """Each franchise's draft capital by position group next to its win percentage from that season on."""
    return marts.win_pct_vs_draft_capital(Inputs(spark, root).position_shares, win_pct_season(spark, root))


def allocation_vs_wins(spark: SparkSession, root: str) -> DataFrame:
    """Team-year cap shares joined to regular-season win percentage."""
    inp = Inputs(spark, root)
    wide = marts.team_cap_share_wide(inp.allocation)
    wins = outcomes.win_pct_season(outcomes.game_outcomes(inp.schedules), inp.lookups.wins_teams)
    return marts.allocation_vs_wins(wide, wins)


def win_pct_cap_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of win percentage on position-group cap shares."""
    return stats.win_pct_cap_regression(spark, allocation_vs_wins(spark, root))


def cap_concentration_vs_wins(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each team-year spreads its cap over its players, next to its win percentage."""
    return stats.cap_concentration_vs_wins(stats.cap_concentration(Inputs(spark, root).allocation), win_pct_season(spark, root))


def study_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Each team-season's win percentage next to its cap shares and draft capital by position group."""
    drafts = marts.franchise_drafts(Inputs(spark, root).position_shares)
    return study.analysis_table(allocation_vs_wins(spark, root), drafts)


def allocation_study_intervals(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """The study's coefficients with 95 % intervals that keep the seasons of a team together."""
    return study.coefficient_intervals(saved(study_analysis(spark, root)), seed)


# Sketches and checks -----------------------------------------------------

def approx_players_by_team_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per team cap sheet and year."""
    return stats.approx_players_by_team_year(Inputs(spark, root).clean_years)


def approx_cap_share_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of player cap shares per year and position group."""
    return stats.approx_cap_share_quantiles(Inputs(spark, root).allocation)


def placeholder_id_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows and cap share of the placeholder player id per year."""
    return quality.placeholder_id_share(Inputs(spark, root).allocation)


def lookup_sheet_check(spark: SparkSession, root: str) -> DataFrame:
    """Size, duplicate keys and missing targets of the four lookup sheets."""
    lk = Inputs(spark, root).lookups
    return quality.lookup_sheet_check(lk.contract_positions, lk.draft_positions,
                                      lk.draft_teams, lk.wins_teams)


def unmapped_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes and names that no lookup sheet maps, with row counts."""
    inp = Inputs(spark, root)
    lk = inp.lookups
    return quality.unmapped_codes_report(
        inp.contracts, inp.draft_picks, inp.schedules, inp.clean_years,
        lk.contract_positions, lk.draft_positions, lk.draft_teams, lk.wins_teams)
