"""Allocation marts: draft and cap shares side by side per year and position.

Both sides are aggregated to years x positions (x franchises) before
they meet, so the joins here work on small tables whatever the size of
the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig
from capledger.functions.columns import group_without_null_keys, sum_or_zero

TEAM_MART_COLUMNS = ("year", "position", "draft_pct_lg", "draft_pct_team", "team",
                     "cap_pct_team", "cap_pct_lg")
LEAGUE_MART_COLUMNS = ("year", "position", "draft_pct_lg", "cap_pct_team", "cap_pct_lg")


def _league_sides(shares: DataFrame, allocation: DataFrame) -> tuple[DataFrame, DataFrame]:
    draft = (shares.where(F.col("position").isNotNull())
             .groupBy("year", "position")
             .agg(F.sum("draft_pct_lg").alias("draft_pct_lg")))
    cap = group_without_null_keys(
        allocation, ["year", "position"],
        sum_or_zero(F.col("cap_pct_team")).alias("cap_pct_team"),
        sum_or_zero(F.col("cap_pct_lg")).alias("cap_pct_lg"))
    return draft, cap


def capital_by_position_year(shares: DataFrame, allocation: DataFrame) -> DataFrame:
    """League mart driven by drafted positions: cap-only pairs (VDU among them) are absent."""
    draft, cap = _league_sides(shares, allocation)
    # Null-safe keys keep Spark from filtering one side's input, so both uses of it share one scan.
    same = draft["year"].eqNullSafe(cap["year"]) & draft["position"].eqNullSafe(cap["position"])
    return draft.join(cap, same, "left").select(
        draft["year"], draft["position"], "draft_pct_lg", "cap_pct_team", "cap_pct_lg")


def capital_by_position_year_full(shares: DataFrame, allocation: DataFrame) -> DataFrame:
    """League mart keeping pairs from either side, residual cap included."""
    draft, cap = _league_sides(shares, allocation)
    return draft.join(cap, ["year", "position"], "full").select(*LEAGUE_MART_COLUMNS)


def _team_mart(shares: DataFrame, allocation: DataFrame, draft_teams: DataFrame) -> DataFrame:
    draft = (shares.where(F.col("position").isNotNull() & F.col("TeamID").isNotNull())
             .groupBy("year", "position", "TeamID")
             .agg(F.sum("draft_pct_lg").alias("draft_pct_lg"),
                  F.sum("draft_pct_team").alias("draft_pct_team")))
    cap = group_without_null_keys(
        allocation, ["year", "team", "position"],
        sum_or_zero(F.col("cap_pct_team")).alias("cap_pct_team"),
        sum_or_zero(F.col("cap_pct_lg")).alias("cap_pct_lg"))
    bridge = draft_teams.select(F.col("CapTeam").alias("_cap_team"),
                                F.col("TeamID").alias("_cap_team_id")).distinct()
    cap = cap.join(bridge, cap["team"] == bridge["_cap_team"], "left")
    d, c = draft.alias("d"), cap.alias("c")
    cond = ((F.col("d.year") == F.col("c.year")) & (F.col("d.position") == F.col("c.position"))
            & (F.col("d.TeamID") == F.col("c._cap_team_id")))
    both = d.join(c, cond, "full")
    return both.select(
        F.coalesce(F.col("d.year"), F.col("c.year")).alias("year"),
        F.coalesce(F.col("d.position"), F.col("c.position")).alias("position"),
        F.coalesce(F.col("d.draft_pct_lg"), F.lit(0.0)).alias("draft_pct_lg"),
        F.coalesce(F.col("d.draft_pct_team"), F.lit(0.0)).alias("draft_pct_team"),
        F.col("c.team").alias("team"),
        F.coalesce(F.col("d.TeamID"), F.col("c._cap_team_id")).alias("TeamID"),
        F.col("c.cap_pct_team").alias("cap_pct_team"),
        F.col("c.cap_pct_lg").alias("cap_pct_lg"))


def capital_by_position_team_year(shares: DataFrame, allocation: DataFrame,
                                  draft_teams: DataFrame) -> DataFrame:
    """Team mart: both sides kept, missing draft shares 0, draft-only rows without a team.

    The draft side is keyed by franchise number and the cap side by team
    name; names reach a number through the distinct (CapTeam, TeamID) pairs
    of the franchise sheet. Rows are not de-duplicated.
    """
    return _team_mart(shares, allocation, draft_teams).select(*TEAM_MART_COLUMNS)


def capital_by_position_team_year_with_id(shares: DataFrame, allocation: DataFrame,
                                          draft_teams: DataFrame) -> DataFrame:
    """The team mart with the franchise number kept."""
    return _team_mart(shares, allocation, draft_teams).select(
        "year", "position", "draft_pct_lg", "draft_pct_team", "team", "TeamID",
        "cap_pct_team", "cap_pct_lg")


def franchise_cap_shares(allocation: DataFrame) -> DataFrame:
    """Cap shares per year, franchise number (``team`` of ``allocation``) and position group."""
    return group_without_null_keys(
        allocation.withColumnRenamed("team", "TeamID"), ["year", "TeamID", "position"],
        sum_or_zero(F.col("cap_pct_team")).alias("cap_pct_team"),
        sum_or_zero(F.col("cap_pct_lg")).alias("cap_pct_lg"))


def cap_share_by_franchise_id(shares: DataFrame, allocation: DataFrame) -> DataFrame:
    """Team mart keyed by franchise number on both sides, so that every row has its franchise."""
    keys = ["year", "TeamID", "position"]
    draft = (shares.where(F.col("position").isNotNull() & F.col("TeamID").isNotNull()).groupBy(*keys)
             .agg(F.sum("draft_pct_lg").alias("draft_pct_lg"), F.sum("draft_pct_team").alias("draft_pct_team")))
    return draft.join(franchise_cap_shares(allocation), keys, "full").select(
        *keys, F.coalesce("draft_pct_lg", F.lit(0.0)).alias("draft_pct_lg"),
        F.coalesce("draft_pct_team", F.lit(0.0)).alias("draft_pct_team"), "cap_pct_team", "cap_pct_lg")


def cap_focus_all_years(team_mart: DataFrame) -> DataFrame:
    """Every team mart row against its team-year cap total (NULL team: NULL totals).

    A window over (year, team) of the already aggregated mart: each
    partition holds one franchise's positions for one season.
    """
    team_year = Window.partitionBy("year", "team")
    total = F.when(F.col("team").isNotNull(),
                   F.coalesce(F.sum("cap_pct_team").over(team_year), F.lit(0.0)))
    return (team_mart.withColumn("cap_total", total)
            .withColumn("cap_other", F.col("cap_total") - F.col("cap_pct_team")))


def cap_focus_breakdown(team_mart: DataFrame, year: int | None = None,
                        position: str | None = None,
                        cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """For one year and position: each team's share against its other positions.

    Totals cover every position of the team in that year; teams without a
    row for the position are absent. Ordered by team, NULL last. The totals
    are a window over the season's mart rows (one per position and team),
    so the mart is computed once and the position filter applies after the
    window has seen every position.
    """
    year = cfg.focus_year if year is None else year
    position = cfg.focus_position if position is None else position
    season = team_mart.where(F.col("year") == F.lit(year))
    total = F.when(F.col("team").isNotNull(),
                   F.coalesce(F.sum("cap_pct_team").over(Window.partitionBy("team")), F.lit(0.0)))
    with_totals = season.withColumn("cap_total", total)
    focus = with_totals.where(F.col("position") == F.lit(position))
    return (focus.withColumn("cap_other", F.col("cap_total") - F.col("cap_pct_team"))
            .orderBy(F.asc_nulls_last("team"), F.asc_nulls_last("draft_pct_lg"),
                     F.asc_nulls_last("cap_pct_team")))


def team_cap_share_wide(allocation: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """One row per team-year with the cap share of each position group side by side.

    Conditional sums in one aggregation rather than a pivot, which would
    first scan the data for the distinct positions.
    """
    groups = list(cfg.position_groups) + [cfg.residual_position]
    pos, share = F.col("position"), F.col("cap_pct_team")
    sums = [sum_or_zero(F.when(pos == F.lit(g), share)).alias(f"cap_{g.lower()}") for g in groups]
    sums.append(sum_or_zero(F.when(pos.isNull(), share)).alias("cap_unmapped"))
    return group_without_null_keys(allocation, ["year", "team"], *sums)


def allocation_vs_wins(wide: DataFrame, win_table: DataFrame,
                       cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each team-year's cap shares next to its regular-season win percentage.

    Cap names and franchise names are compared exactly, so former or
    lower-case cap names find no win row.
    """
    wins = win_table.select(F.col("year").alias("_year"), F.col("Team").alias("_name"), "win_pct")
    joined = wide.join(wins, wide["year"].eqNullSafe(wins["_year"]) & wide["team"].eqNullSafe(wins["_name"]))
    share_cols = [c for c in wide.columns if c.startswith("cap_")]
    return joined.select("year", "team", "win_pct", *share_cols)


def franchise_drafts(shares: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each franchise's share of a year's draft value, in all and by position group."""
    pos, share = F.col("position"), F.col("draft_pct_lg")
    groups = list(cfg.position_groups)
    sums = [sum_or_zero(F.when(pos == F.lit(g), share)).alias(f"draft_{g.lower()}") for g in groups]
    other = F.when(pos.isNull() | ~pos.isin(groups), share)
    return (shares.where(F.col("CapTeam").isNotNull()).groupBy("year", F.col("CapTeam").alias("team"))
            .agg(sum_or_zero(share).alias("draft_pct_lg"), *sums, sum_or_zero(other).alias("draft_unmapped")))


def win_pct_vs_draft_capital(shares: DataFrame, win_table: DataFrame,
                             cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each franchise's draft capital next to its win percentage in that season and every later one.

    The draft side has one row per year and franchise, with its share of the
    league's draft value in all and by position group; both sides are small
    before they meet.
    """
    drafts = franchise_drafts(shares, cfg)
    wins = win_table.select(F.col("year").alias("season"), F.col("Team").alias("_name"), "win_pct")
    joined = drafts.join(wins, (drafts["team"] == wins["_name"]) & (wins["season"] >= drafts["year"]))
    return joined.select("year", "team", "season", *drafts.columns[2:], "win_pct")
