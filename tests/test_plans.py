"""Plan shape: no Python in the hot path, broadcast lookups, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from capledger.plans import queries
from tests.conftest import data_dir

BATCH = ["cap_allocation", "capital_by_position_team_year", "win_pct_season",
         "draft_capital_shares", "pick_value_charts_all", "unmapped_codes_report",
         "team_cap_share_wide", "schedules_latest"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udfs(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_lookups_are_broadcast_and_filters_pushed(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(queries.win_pct_season(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(season,2013)" in plan and "EqualTo(game_type,REG)" in plan


def test_history_scan_reads_only_used_fields(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(queries.contract_years(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "cols:array<struct<year:string,team:string,cap_percent:double>>" in plan
    assert "base_salary" not in plan


def test_cap_branch_scans_contracts_once(spark):
    df = queries.cap_allocation(spark, data_dir("sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") - final.count("contract_positions.parquet") == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("name", ["capital_by_position_year", "capital_by_position_team_year", "cap_focus_breakdown"])
def test_marts_read_picks_once(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "pfr_player_name" not in line and "season" in line for line in final.splitlines()) == 1


def test_hot_player_id_is_split_by_skew_join(spark):
    from pyspark.sql import functions as F

    from capledger.operators import contracts as cap

    # Made-up rows: a third carry the placeholder id 0, as unmatched players do.
    rows = spark.range(60000).select(
        F.concat(F.lit("P"), (F.col("id") % 5000).cast("string")).alias("player"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000).cast("long").alias("otc_id"),
        F.lit(2017).alias("year"),
        F.concat(F.lit("T"), (F.col("id") % 32).cast("string")).alias("team"),
        F.lit("QB").alias("position"),
        (F.col("id") % 97 / 1000.0).alias("cap_percent"))
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        df = cap.split_cap_share(rows)
        result = df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        for key in small:
            spark.conf.unset(key)
    assert "SortMergeJoin(skew=true)" in final
    assert "BroadcastHashJoin" not in final
    hot = [r for r in result if r.otc_id == 0]
    assert {r.num_positions for r in hot} == {len(hot)}


def test_split_player_years_keeps_its_partitions(spark):
    from capledger.operators import contracts as cap

    # Made-up rows: each is published twice, and id 0 stands for many players.
    rows = [("A", 1, 2020, "Bears", "QB", 0.1), ("A", 1, 2020, "Jets", "QB", None), ("B", 2, 2020, "Jets", "WR", 0.2),
            *((f"P{i}", 0, 2020, f"T{i % 3}", None, 0.01) for i in range(9)), ("C", None, 2020, "Jets", "WR", 0.2)]
    named = spark.createDataFrame(rows * 2, "player string, otc_id long, year int, team string, position string, cap_percent double")
    df = cap.split_player_years(named)
    assert sorted(map(tuple, df.collect())) == [(0, 2020, 9, 3, 0, 9), (1, 2020, 2, 2, 1, 1)]
    assert "AQEShuffleRead" not in _plan(df).split("== Initial Plan ==")[0]
