"""Cap branch: flatten contract histories into a per-player, per-team allocation.

Order matters and follows the study: flatten, keep the seasons, rename
teams, map positions, remove duplicates across contracts, count each
player-year's rows, divide, then add one residual row per team-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig
from capledger.functions.columns import (
    nan_to_null, ratio, rename_values, strict_int, sum_or_zero,
)

CLEAN_COLUMNS = ("player", "otc_id", "year", "team", "position", "cap_percent")
ALLOCATION_COLUMNS = ("player", "otc_id", "year", "team", "position",
                      "num_positions", "cap_pct_team", "cap_pct_lg")


def contracts_with_history(contracts: DataFrame) -> DataFrame:
    """Contracts whose history list is present (an empty list counts)."""
    return (contracts.where(F.col("cols").isNotNull())
            .select("contract_id", "player", "gsis_id", "otc_id", "position",
                    F.size("cols").alias("n_cols")))


def contract_years(contracts: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """One row per history element, keyed by (contract_id, idx), summary rows dropped.

    ``inline``-style generation keeps the parent's columns, so no join back
    to the contract is needed. Elements whose team is NULL are kept.
    """
    exploded = (contracts.where(F.col("cols").isNotNull())
                .select("contract_id", "player", "otc_id", "position",
                        F.posexplode("cols").alias("idx", "e")))
    return (exploded.where(~F.col("e.team").eqNullSafe(cfg.total_label))
            .select("contract_id", "idx", "player", "otc_id", "position",
                    F.col("e.year").alias("year"), F.col("e.team").alias("team"),
                    nan_to_null(F.col("e.cap_percent")).alias("cap_percent")))


def clean_contract_years(years: DataFrame, contract_positions: DataFrame,
                         cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The rows of :func:`named_contract_years`, de-duplicated."""
    return named_contract_years(years, contract_positions, cfg).dropDuplicates(list(CLEAN_COLUMNS))


def named_contract_years(years: DataFrame, contract_positions: DataFrame,
                         cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Seasons in range, with current team names and position groups.

    Raw position codes are matched exactly (a NULL code only matches a NULL
    sheet entry); an unmatched code becomes a NULL group and a code listed
    k times yields k rows, which de-duplication collapses when the groups agree.
    """
    typed = (years
             .select("player", "otc_id", strict_int(F.col("year")).alias("year"),
                     rename_values(F.col("team"), cfg.team_aliases).alias("team"),
                     F.col("position").alias("raw_position"), "cap_percent")
             .where(F.col("year").between(cfg.first_year, cfg.last_year)))
    sheet = contract_positions.select(F.col("contracts_data_position").alias("_code"),
                                      F.col("position_mapping").alias("position"))
    mapped = typed.join(sheet, typed["raw_position"].eqNullSafe(sheet["_code"]), "left")
    return mapped.select(*CLEAN_COLUMNS)


def franchise_contract_years(years: DataFrame, contract_positions: DataFrame, draft_teams: DataFrame,
                             cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Like :func:`clean_contract_years`, with ``team`` as the franchise's number.

    Names are renamed and matched without letter case before duplicates are
    removed, so rows that differ only in how a franchise is written are one
    row. A name that no franchise has becomes NULL.
    """
    current = {old.lower(): new for old, new in cfg.team_aliases}
    lowered = years.withColumn("team", rename_values(F.lower("team"), current.items()))
    named = named_contract_years(lowered, contract_positions, cfg)
    numbers = draft_teams.groupBy(F.lower("CapTeam").alias("_name")).agg(F.min("TeamID").alias("_number"))
    numbered = named.join(numbers, F.lower(named["team"]) == numbers["_name"], "left")
    return numbered.withColumn("team", F.col("_number")).select(*CLEAN_COLUMNS).dropDuplicates(list(CLEAN_COLUMNS))


def player_year_counts(clean: DataFrame) -> DataFrame:
    """(year, otc_id, num_positions): rows with a cap charge per player-year.

    Every group is counted, the NULL id included, and unfiltered, so the
    plan above the de-duplication is the same wherever the counts are used
    and Spark reuses one shuffle for all of them.
    """
    return clean.groupBy("year", "otc_id").agg(F.count("cap_percent").alias("num_positions"))


def split_cap_share(clean: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Divide each player-year's cap charges by its count of charged rows.

    The count is an aggregation (partial counts before the shuffle) joined
    back, not a window: a window cannot be split, so every row of the
    placeholder id's season would land in one task. The join back is a
    sort-merge join whose hot partition adaptive execution splits into
    several tasks (skew join), each paired with the one matching count.
    The counts grow with the number of player-years, so the join is pinned
    to sort-merge: runtime statistics of their compressed shuffle output
    must not turn them into a broadcast. Rows with a NULL id get a NULL
    count.
    """
    counts = player_year_counts(clean).select(
        F.col("year").alias("_y"), F.col("otc_id").alias("_id"), "num_positions").hint("merge")
    joined = clean.join(counts, _same_player_year(clean, counts), "left")
    count = F.when(F.col("otc_id").isNotNull(), F.col("num_positions"))
    return joined.select(
        *CLEAN_COLUMNS, count.alias("num_positions"),
        ratio(F.col("cap_percent"), count).alias("cap_percent_std"))


def _same_player_year(rows: DataFrame, counts: DataFrame):
    """Join condition on (year, otc_id), NULLs matching each other.

    Null-safe equality keeps Spark from inferring ``IS NOT NULL`` filters
    for one side only, which would make the two sides' plans differ below
    the de-duplication and cost a second shuffle of every row.
    """
    return rows["year"].eqNullSafe(counts["_y"]) & rows["otc_id"].eqNullSafe(counts["_id"])


def residual_cap(clean: DataFrame) -> DataFrame:
    """Per (year, team): 1 minus the cap the listed rows account for; not clamped.

    Charges are first summed per (year, team, player id) and divided by the
    player-year's count there, so the hot placeholder id contributes one
    row per team instead of all its rows to the join. Groups whose team is
    NULL are dropped after the aggregation (``count(team) > 0``), a filter
    Spark cannot move below the shared de-duplication.
    """
    per_player = clean.groupBy("year", "team", "otc_id").agg(
        F.sum("cap_percent").alias("_charged"), F.count("team").alias("_named"))
    counts = player_year_counts(clean).select(
        F.col("year").alias("_y"), F.col("otc_id").alias("_id"), "num_positions").hint("merge")
    shares = per_player.join(counts, _same_player_year(per_player, counts), "left")
    count = F.when(F.col("otc_id").isNotNull(), F.col("num_positions"))
    grouped = shares.groupBy("year", "team").agg(
        (F.lit(1.0) - sum_or_zero(ratio(F.col("_charged"), count))).alias("residual"),
        F.sum("_named").alias("_named"))
    return grouped.where(F.col("_named") > 0).select("year", "team", "residual")


def cap_allocation_from(split: DataFrame, residual: DataFrame,
                        cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Player rows plus one residual row per team-year, with league-scaled shares."""
    players = split.select(
        "player", "otc_id", "year", "team", "position", "num_positions",
        F.col("cap_percent_std").alias("cap_pct_team"))
    residuals = residual.select(
        F.lit(cfg.residual_player).alias("player"),
        F.lit(None).cast("long").alias("otc_id"), "year", "team",
        F.lit(cfg.residual_position).alias("position"),
        F.lit(1).cast("long").alias("num_positions"),
        F.col("residual").alias("cap_pct_team"))
    both = players.unionByName(residuals)
    return both.withColumn("cap_pct_lg", F.col("cap_pct_team") / F.lit(float(cfg.league_size)))


def cap_allocation(contracts: DataFrame, contract_positions: DataFrame,
                   cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The whole cap branch from raw contracts to the allocation table."""
    clean = clean_contract_years(contract_years(contracts, cfg), contract_positions, cfg)
    return cap_allocation_from(split_cap_share(clean, cfg), residual_cap(clean), cfg)


def contracts_missing_history(contracts: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Recent contracts without a history list, cheapest guarantee first.

    Signed in ``audit_min_year`` or later but not in ``audit_excluded_year``;
    NULL signing years fail the test. NULL guarantees sort last and ties
    are broken by contract_id so the order is total.
    """
    year = F.col("year_signed")
    return (contracts
            .where(F.col("cols").isNull() & (year >= cfg.audit_min_year)
                   & (year != cfg.audit_excluded_year))
            .orderBy(F.asc_nulls_last("guaranteed"), F.asc("contract_id")))


def split_player_years(named: DataFrame) -> DataFrame:
    """Player-years whose cap charge is spread over more than one row, duplicates not counted.

    ``num_positions`` counts the rows with a cap charge, the divisor that
    :func:`split_cap_share` applies to each of them. Rows are first summed per
    team and position, so a placeholder id never lands whole in one task. Both
    shuffles keep the session's number of partitions: strings compress so well
    that adaptive execution would merge them into a few that take much memory.
    """
    partitions = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = ["otc_id", "year", "team", "position"]
    per_team = (named.where(F.col("otc_id").isNotNull())
                .repartition(partitions, *group)
                .dropDuplicates(list(CLEAN_COLUMNS))
                .groupBy(*group)
                .agg(F.count(F.lit(1)).alias("rows"), F.count("cap_percent").alias("charged")))
    return (per_team.repartition(partitions, "otc_id", "year")
            .groupBy("otc_id", "year")
            .agg(F.sum("rows").alias("rows"),
                 F.size(F.collect_set("team")).cast("long").alias("teams"),
                 F.size(F.collect_set("position")).cast("long").alias("positions"),
                 F.sum("charged").alias("num_positions"))
            .where(F.col("rows") > 1))
