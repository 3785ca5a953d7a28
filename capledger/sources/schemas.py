"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so a column
the data lacks is caught on entry instead of turning into silent NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One element of a contract's yearly cap history.
HISTORY_ELEMENT = _struct(
    ("year", StringType()), ("team", StringType()),
    ("base_salary", DoubleType()), ("cap_number", DoubleType()),
    ("cap_percent", DoubleType()),
)

# The three history fields the cap branch uses; reading only them lets the
# Parquet reader skip the other nested columns.
HISTORY_ELEMENT_USED = _struct(
    ("year", StringType()), ("team", StringType()), ("cap_percent", DoubleType()),
)

CONTRACTS = _struct(
    ("contract_id", LongType()), ("player", StringType()),
    ("position", StringType()), ("team", StringType()),
    ("is_active", BooleanType()), ("year_signed", IntegerType()),
    ("years", IntegerType()), ("value", DoubleType()), ("apy", DoubleType()),
    ("guaranteed", DoubleType()), ("apy_cap_pct", DoubleType()),
    ("gsis_id", StringType()), ("otc_id", LongType()),
    ("cols", ArrayType(HISTORY_ELEMENT, True)),
    ("loaded_at", TimestampType()),
)

CONTRACT_DEALS = _struct(("contract_id", LongType()), ("deal_id", LongType()))

DRAFT_PICKS = _struct(
    ("season", IntegerType()), ("round", IntegerType()), ("pick", IntegerType()),
    ("team", StringType()), ("gsis_id", StringType()),
    ("pfr_player_name", StringType()), ("position", StringType()),
    ("category", StringType()), ("side", StringType()),
    ("loaded_at", TimestampType()),
)

SCHEDULES = _struct(
    ("game_id", StringType()), ("season", IntegerType()),
    ("game_type", StringType()), ("week", IntegerType()),
    ("kickoff", TimestampType()), ("home_team", StringType()),
    ("away_team", StringType()), ("home_score", IntegerType()),
    ("away_score", IntegerType()), ("result", IntegerType()),
    ("overtime", IntegerType()), ("loaded_at", TimestampType()),
)

CHART_PAGES = _struct(
    ("page_id", LongType()), ("url", StringType()),
    ("fetched_at", TimestampType()), ("html", StringType()),
)

CONTRACT_POSITIONS = _struct(
    ("contracts_data_position", StringType()), ("position_mapping", StringType()),
)

DRAFT_POSITIONS = _struct(
    ("draft_data_position", StringType()), ("position_mapping", StringType()),
    ("side", StringType()),
)

DRAFT_TEAMS = _struct(
    ("DraftTeamAbv", StringType()), ("TeamID", IntegerType()),
    ("CapTeam", StringType()),
)

WINS_TEAMS = _struct(("WinsTeamAbv", StringType()), ("Team", StringType()))

SCHEMAS: dict[str, StructType] = {
    "contracts": CONTRACTS,
    "contract_deals": CONTRACT_DEALS,
    "draft_picks": DRAFT_PICKS,
    "schedules": SCHEDULES,
    "chart_pages": CHART_PAGES,
    "contract_positions": CONTRACT_POSITIONS,
    "draft_positions": DRAFT_POSITIONS,
    "draft_teams": DRAFT_TEAMS,
    "wins_teams": WINS_TEAMS,
}

# Columns each job cannot run without; a read fails when one is missing.
REQUIRED: dict[str, tuple[str, ...]] = {
    "contracts": ("contract_id", "player", "gsis_id", "otc_id", "position", "year_signed", "guaranteed", "cols"),
    "contract_deals": ("contract_id", "deal_id"),
    "draft_picks": ("season", "pick", "team", "position"),
    "schedules": ("game_id", "loaded_at", "season", "game_type", "home_team", "away_team", "result", "week"),
    "chart_pages": ("page_id", "html"),
    "contract_positions": ("contracts_data_position", "position_mapping"),
    "draft_positions": ("draft_data_position", "position_mapping"),
    "draft_teams": ("DraftTeamAbv", "TeamID", "CapTeam"),
    "wins_teams": ("WinsTeamAbv", "Team"),
}

# Output schema of the team mart, used to read its CSV back.
TEAM_MART = _struct(
    ("year", IntegerType()), ("position", StringType()),
    ("draft_pct_lg", DoubleType()), ("draft_pct_team", DoubleType()),
    ("team", StringType()), ("cap_pct_team", DoubleType()),
    ("cap_pct_lg", DoubleType()),
)

LEAGUE_MART = _struct(
    ("year", IntegerType()), ("position", StringType()),
    ("draft_pct_lg", DoubleType()), ("cap_pct_team", DoubleType()),
    ("cap_pct_lg", DoubleType()),
)

WIN_TABLE = _struct(
    ("year", IntegerType()), ("win_pct", DoubleType()), ("Team", StringType()),
)


def with_history_fields(schema: StructType, element: StructType) -> StructType:
    """``schema`` with the history column narrowed to ``element``'s fields."""
    return StructType([
        StructField(f.name, ArrayType(element, True), True) if f.name == "cols" else f
        for f in schema.fields
    ])
