"""Data-quality reports over the lookup sheets and the codes they fail to map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig


def sheet_summary(sheet: DataFrame, name: str, key: str, target_null: F.Column) -> DataFrame:
    """(sheet, rows, duplicate_keys, null_targets) of one lookup sheet."""
    per_key = sheet.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(target_null).alias("null_targets"))
    return per_key.agg(
        F.lit(name).alias("sheet"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum("null_targets"), F.lit(0)).cast("long").alias("null_targets"))


def lookup_sheet_check(contract_positions: DataFrame, draft_positions: DataFrame,
                       draft_teams: DataFrame, wins_teams: DataFrame) -> DataFrame:
    """Size, keys listed more than once and rows without a target, per sheet."""
    parts = [
        sheet_summary(contract_positions, "contract_positions", "contracts_data_position",
                      F.col("position_mapping").isNull()),
        sheet_summary(draft_positions, "draft_positions", "draft_data_position",
                      F.col("position_mapping").isNull()),
        sheet_summary(draft_teams, "draft_teams", "DraftTeamAbv",
                      F.col("TeamID").isNull() | F.col("CapTeam").isNull()),
        sheet_summary(wins_teams, "wins_teams", "WinsTeamAbv", F.col("Team").isNull()),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _unmatched(codes: DataFrame, keys: DataFrame, source: str) -> DataFrame:
    """Counts per code of ``codes.code`` values absent from ``keys._key`` (NULL never matches)."""
    missing = codes.join(keys, codes["code"] == keys["_key"], "left_anti")
    return (missing.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "code", "rows"))


def unmapped_codes_report(contracts: DataFrame, draft_picks: DataFrame, schedules: DataFrame,
                          clean_years: DataFrame, contract_positions: DataFrame,
                          draft_positions: DataFrame, draft_teams: DataFrame,
                          wins_teams: DataFrame) -> DataFrame:
    """Raw codes and names no sheet maps, with how many rows carry them.

    Matching is exact. The key sets come from the fixed-size sheets, so the
    anti joins are planned as broadcasts from their size estimates. Each
    source is aggregated on its own code with partial counts before the
    shuffle, so a frequent unmapped code costs no more than a rare one.
    """
    mapped_positions = (contract_positions.where(F.col("position_mapping").isNotNull())
                        .select(F.col("contracts_data_position").alias("_key")).distinct())
    draft_codes = draft_positions.select(F.col("draft_data_position").alias("_key")).distinct()
    draft_abvs = draft_teams.select(F.col("DraftTeamAbv").alias("_key")).distinct()
    cap_names = draft_teams.select(F.col("CapTeam").alias("_key")).distinct()
    win_abvs = wins_teams.select(F.col("WinsTeamAbv").alias("_key")).distinct()
    sides = schedules.select(F.explode(F.array("home_team", "away_team")).alias("code"))
    parts = [
        _unmatched(contracts.select(F.col("position").alias("code")), mapped_positions,
                   "contract_position"),
        _unmatched(draft_picks.select(F.col("position").alias("code")), draft_codes,
                   "draft_position"),
        _unmatched(draft_picks.select(F.col("team").alias("code")), draft_abvs,
                   "draft_team"),
        _unmatched(sides, win_abvs, "wins_team"),
        _unmatched(clean_years.select(F.col("team").alias("code")), cap_names,
                   "cap_team"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def placeholder_id_share(allocation: DataFrame, placeholder_id: int = 0,
                         cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Per year: player rows and cap share carried by the placeholder player id.

    ``rows`` and ``cap_share`` cover the placeholder's player rows;
    ``row_share`` and ``cap_share_of_players`` relate them to all player rows
    (residual rows excluded) of the year. One aggregation with partial
    sums, however many rows the placeholder holds.
    """
    is_player = F.col("otc_id").isNotNull() | (F.col("player") != F.lit(cfg.residual_player))
    hot = is_player & F.coalesce(F.col("otc_id") == F.lit(placeholder_id), F.lit(False))
    share = F.col("cap_pct_team")
    # Conditional aggregates instead of a row filter, so no filter is pushed
    # into the shared steps of the cap branch.
    grouped = allocation.groupBy("year").agg(
        F.count_if(hot).alias("rows"),
        F.count_if(is_player).alias("_all_rows"),
        F.coalesce(F.sum(F.when(hot, share)), F.lit(0.0)).alias("cap_share"),
        F.coalesce(F.sum(F.when(is_player, share)), F.lit(0.0)).alias("_all_share"))
    return grouped.where(F.col("_all_rows") > 0).select(
        "year", "rows", (F.col("rows") / F.col("_all_rows")).alias("row_share"), "cap_share",
        F.try_divide(F.col("cap_share"), F.col("_all_share")).alias("cap_share_of_players"))
