"""Draft branch: pick value charts from web pages, valued picks and draft shares.

Charts are extracted per page with array functions (no shuffle); the one
chart used for valuation is a single page, so its size is bounded by one
page and it is broadcast after a row count. League and team totals are
aggregated (partial sums before the shuffle) and joined back as broadcast
tables whose size is bounded by seasons x franchises.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig
from capledger.functions import html
from capledger.functions.columns import ratio
from capledger.sources.lookups import bounded_broadcast, sized_broadcast

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
VALUED_COLUMNS = ("year", "round", "pick", "team", "gsis_id", "pfr_player_name",
                  "fs_val", "DraftTeamAbv", "TeamID", "CapTeam", "position")


def _page_rows(pages: DataFrame) -> DataFrame:
    """(page_id, table rows as arrays of cell text) for every page."""
    return pages.select("page_id", html.table_rows(html.first_table(F.col("html"))).alias("rows"))


def html_table_extract(pages: DataFrame) -> DataFrame:
    """One row per cell of the first table of every page: (page_id, row_idx, col_idx, cell)."""
    rows = _page_rows(pages).select("page_id", F.posexplode("rows").alias("row_idx", "cells"))
    return rows.select("page_id", "row_idx", F.posexplode("cells").alias("col_idx", "cell"))


def _chart_entries(rows: Column, pairs: int) -> Column:
    """Array of (pick, fs_val) structs read from a table's rows after the header.

    Pair j of a row is the cell at 2j (pick) and 2j+1 (value); commas are
    removed, and a pair counts only when both cells are numeric and the
    pick is a whole number that fits an integer.
    """
    def pair(cells: Column, j: Column) -> Column:
        return F.struct(F.replace(F.get(cells, j * 2), F.lit(","), F.lit("")).alias("p"),
                        F.replace(F.get(cells, j * 2 + 1), F.lit(","), F.lit("")).alias("v"))

    def typed(x: Column) -> Column:
        pick = x["p"].try_cast("double")
        ok = (x["p"].rlike(NUMBER) & x["v"].rlike(NUMBER) & (pick == F.floor(pick))
              & pick.between(-2147483648, 2147483647))
        return F.when(F.coalesce(ok, F.lit(False)), F.struct(
            pick.cast("int").alias("pick"), x["v"].try_cast("double").alias("fs_val")))

    slots = F.sequence(F.lit(0), F.lit(pairs - 1))
    body = F.filter(rows, lambda cells, i: i > 0)
    raw = F.flatten(F.transform(body, lambda cells: F.transform(slots, lambda j: pair(cells, j))))
    return F.filter(F.transform(raw, typed), lambda e: e.isNotNull())


def chart_entries(pages: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """(page_id, has_table, entries) with the page's chart as an array of structs."""
    rows = html.table_rows(html.first_table(F.col("html")))
    return pages.select(
        "page_id", html.has_table(F.col("html")).alias("has_table"),
        F.coalesce(_chart_entries(rows, cfg.chart_pairs),
                   F.array().cast("array<struct<pick:int,fs_val:double>>")).alias("entries"))


def pick_value_charts_all(pages: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """(page_id, pick, fs_val) for every chart entry of every page."""
    return chart_entries(pages, cfg).select("page_id", F.inline("entries"))


def pick_value_chart(pages: DataFrame, page_id: int | None = None,
                     cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The (pick, fs_val) chart of one page, by default page 1, the standard chart."""
    chosen = cfg.chart_page_id if page_id is None else page_id
    one = pages.where(F.col("page_id") == F.lit(chosen))
    return pick_value_charts_all(one, cfg).select("pick", "fs_val")


def chart_page_check(pages: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Per page: whether it has a table, its chart size and whether picks are exactly 1-256."""
    full = 32 * cfg.chart_pairs
    picks = F.transform(F.col("entries"), lambda e: e["pick"])
    n = F.size("entries").cast("long")
    complete = ((n == full) & (F.size(F.array_distinct(picks)) == full)
                & (F.array_min(picks) == 1) & (F.array_max(picks) == full))
    return chart_entries(pages, cfg).select(
        "page_id", "has_table", n.alias("chart_rows"),
        F.coalesce(complete, F.lit(False)).alias("complete"))


def chart_revision_spread(charts: DataFrame) -> DataFrame:
    """Per pick: pages listing it and the min, max and mean value across them."""
    return (charts.groupBy("pick")
            .agg(F.countDistinct("page_id").alias("pages"),
                 F.min("fs_val").alias("min_val"), F.max("fs_val").alias("max_val"),
                 F.avg("fs_val").alias("avg_val")))


def smoothed_pick_values(pages: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The mean value of each pick over all complete charts, smoothed so that a later pick is never worth more.

    Neighbouring picks whose means rise are pooled until none do, which gives
    the falling curve nearest to the means, each pick weighing the same. Only the means,
    one per pick of a complete chart, are smoothed; Spark takes them over all pages.
    """
    means = pick_value_charts_all(pages.join(chart_page_check(pages, cfg).where("complete").select("page_id"), "page_id", "left_semi"), cfg).groupBy(
        "pick").agg(F.count(F.lit(1)).alias("pages"), F.avg("fs_val").alias("avg_val"))

    def pooled(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pick")
        pools: list[tuple[float, int]] = []  # sum and number of values
        for value in rows.column("avg_val").to_pylist():
            total, count = value, 1
            while pools and pools[-1][0] * count < total * pools[-1][1]:
                total, count = total + pools[-1][0], count + pools[-1][1]
                pools.pop()
            pools.append((total, count))
        return rows.append_column("smooth_val", pa.array([total / count for total, count in pools for _ in range(count)]))

    return means.groupBy().applyInArrow(pooled, "pick int, pages long, avg_val double, smooth_val double")


def _valued_with_flag(picks: DataFrame, chart: DataFrame, draft_teams: DataFrame,
                      draft_positions: DataFrame, cfg: AllocationConfig) -> DataFrame:
    in_range = (picks.where(F.col("season").between(cfg.first_year, cfg.last_year))
                .select(F.col("season").alias("year"), "round", "pick", "team", "gsis_id",
                        "pfr_player_name", F.col("position").alias("raw_position")))
    values = sized_broadcast(chart.select(F.col("pick").alias("_chart_pick"),
                                          F.col("fs_val").alias("_chart_val")),
                             cfg.max_broadcast_rows)
    valued = in_range.join(values, in_range["pick"] == values["_chart_pick"], "left")
    teams = draft_teams.select("DraftTeamAbv", "TeamID", "CapTeam")
    with_team = valued.join(teams, valued["team"] == teams["DraftTeamAbv"], "left")
    groups = draft_positions.select(F.col("draft_data_position").alias("_code"),
                                    F.col("position_mapping").alias("position"))
    with_group = with_team.join(groups, with_team["raw_position"] == groups["_code"], "left")
    return with_group.select(
        "year", "round", "pick", "team", "gsis_id", "pfr_player_name",
        F.coalesce(F.col("_chart_val"), F.lit(cfg.default_pick_value)).alias("fs_val"),
        "DraftTeamAbv", "TeamID", "CapTeam", "position",
        F.col("_chart_pick").isNotNull().alias("_on_chart"))


def valued_draft_picks(picks: DataFrame, chart: DataFrame, draft_teams: DataFrame,
                       draft_positions: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Picks of the study's seasons with chart value, franchise and position group."""
    return _valued_with_flag(picks, chart, draft_teams, draft_positions, cfg).drop("_on_chart")


def default_valued_picks(picks: DataFrame, chart: DataFrame, draft_teams: DataFrame,
                         draft_positions: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Picks valued at the default because the chart lacks them, per year and reason."""
    flagged = _valued_with_flag(picks, chart, draft_teams, draft_positions, cfg)
    reason = F.when(F.col("pick").isNull(), F.lit("null_pick")).otherwise(F.lit("off_chart"))
    return (flagged.where(~F.col("_on_chart"))
            .groupBy("year", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("picks")))


def draft_value_by_year(valued: DataFrame) -> DataFrame:
    """League draft value and pick count per year."""
    return valued.groupBy("year").agg(F.sum("fs_val").alias("total_value"),
                                      F.count(F.lit(1)).alias("picks"))


def draft_value_by_team_year(valued: DataFrame) -> DataFrame:
    """Franchise draft value and pick count per year; abbreviations of a franchise merge."""
    return (valued.where(F.col("TeamID").isNotNull())
            .groupBy("year", "TeamID")
            .agg(F.sum("fs_val").alias("total_value"), F.count(F.lit(1)).alias("picks")))


def draft_value_by_position_year(valued: DataFrame) -> DataFrame:
    """Chart points and pick count per year and position group (unmapped codes left out)."""
    return (valued.where(F.col("position").isNotNull())
            .groupBy("year", "position")
            .agg(F.sum("fs_val").alias("total_value"), F.count(F.lit(1)).alias("picks")))


def draft_capital_shares(valued: DataFrame, franchise_bound: int,
                         cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each pick's share of its year's league value and of its franchise's value.

    Both totals come from one aggregation per (year, TeamID), the NULL
    franchise included; the league total is the sum of that year's rows.
    ``franchise_bound`` is an upper limit of distinct TeamIDs (the row count
    of the franchise sheet); totals have at most seasons x that many rows,
    which decides whether they are broadcast back to the picks.
    """
    per_team = valued.groupBy("year", "TeamID").agg(F.sum("fs_val").alias("_team"))
    league = per_team.groupBy("year").agg(F.sum("_team").alias("_league"))
    team = per_team.where(F.col("TeamID").isNotNull())
    league = bounded_broadcast(league, cfg.season_count, cfg.max_broadcast_rows)
    team = bounded_broadcast(team, cfg.season_count * franchise_bound, cfg.max_broadcast_rows)
    shares = valued.join(league, "year", "left").join(team, ["year", "TeamID"], "left")
    return shares.select(
        *VALUED_COLUMNS,
        ratio(F.col("fs_val"), F.col("_league")).alias("draft_pct_lg"),
        ratio(F.col("fs_val"), F.col("_team")).alias("draft_pct_team"))


def draft_shares_by_position(valued: DataFrame) -> DataFrame:
    """Draft shares summed per year, franchise and position group, for the marts.

    Points are summed first, so the picks are read once; league and franchise
    totals are then windows over a table of years x franchises x positions.
    """
    sums = valued.groupBy("year", "TeamID", "CapTeam", "position").agg(F.sum("fs_val").alias("_points"))
    league = F.sum("_points").over(Window.partitionBy("year"))
    team = F.when(F.col("TeamID").isNotNull(), F.sum("_points").over(Window.partitionBy("year", "TeamID")))
    return sums.select("year", "TeamID", "CapTeam", "position", ratio(F.col("_points"), league).alias("draft_pct_lg"),
                       ratio(F.col("_points"), team).alias("draft_pct_team"))


def charts_in_force(picks: DataFrame, pages: DataFrame, cfg: AllocationConfig = DEFAULT) -> dict[int, int]:
    """The page whose chart each season's draft went by: the last complete one fetched before its first pick was published.

    Of pages fetched at the same time the smallest number counts, and a draft
    before any complete chart goes by the standard page. Both the drafts' dates
    (one per season) and the answer are a row or less per season; pages are
    only aggregated, never paired with each other.
    """
    drafts = {row.season: row.first for row in picks.where(F.col("season").between(cfg.first_year, cfg.last_year)).groupBy("season").agg(
        F.unix_micros(F.min("loaded_at")).alias("first")).collect()}
    if not drafts:
        return {}
    complete = chart_page_check(pages, cfg).where("complete").select("page_id").join(
        pages.select("page_id", F.unix_micros("fetched_at").alias("fetched")), "page_id")
    page = F.struct("fetched", (-F.col("page_id")).alias("page"))
    last = complete.agg(*(F.max(F.when(F.col("fetched") < first, page)).alias(str(season)) for season, first in drafts.items())).first()
    return {season: cfg.chart_page_id if last[str(season)] is None else -last[str(season)].page for season in drafts}


def draft_capital_by_period_chart(valued: DataFrame, in_force: dict[int, int], pages: DataFrame,
                                  cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each franchise's share of a year's draft value by the chart of that time and by the standard chart."""
    seasons = F.broadcast(valued.sparkSession.createDataFrame(list(in_force.items()), "year int, chart_page long"))  # a row per season
    charts = pick_value_charts_all(pages.where(F.col("page_id").isin(sorted(set(in_force.values())))), cfg).select(
        F.col("page_id").alias("chart_page"), "pick", F.col("fs_val").alias("_then"))
    sums = (valued.select("year", "TeamID", "pick", "fs_val").join(seasons, "year")
            .join(sized_broadcast(charts, cfg.max_broadcast_rows), ["chart_page", "pick"], "left")
            .groupBy("year", "TeamID", "chart_page")
            .agg(F.sum(F.coalesce("_then", F.lit(cfg.default_pick_value))).alias("_then"), F.sum("fs_val").alias("_ref")))
    year = Window.partitionBy("year")
    shares = sums.select("year", "TeamID", "chart_page", *(
        ratio(F.col(f"_{chart}"), F.sum(f"_{chart}").over(year)).alias(f"draft_pct_{chart}") for chart in ("then", "ref")))
    return shares.where(F.col("TeamID").isNotNull())
