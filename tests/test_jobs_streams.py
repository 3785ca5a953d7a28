"""Written outputs read back equal; streams in several batches and after a restart equal batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from capledger.plans import jobs, queries
from capledger.sources import schemas, sinks
from capledger.streaming import contracts_stream, schedules_stream
from tests import cases
from tests.conftest import assert_same_rows, data_dir

LOOKUPS = ("contract_positions", "draft_positions", "draft_teams", "wins_teams")


def _split_folder(spark, tmp_path, table, parts, shuffle=False):
    """A copy of the odd tables where ``table`` is a folder of ``parts`` files."""
    src = data_dir("odd")
    root = tmp_path / "in"
    root.mkdir()
    for name in LOOKUPS:
        os.symlink(os.path.join(src, f"{name}.parquet"), root / f"{name}.parquet")
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    if shuffle:
        df = df.orderBy(F.rand(7))
    df.repartition(parts).write.parquet(str(root / f"{table}.parquet"))
    return str(root)


def test_allocation_refresh_round_trip(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "out")
    first = {r.output: r.rows for r in jobs.allocation_refresh(spark, root, out).collect()}
    again = {r.output: r.rows for r in jobs.allocation_refresh(spark, root, out).collect()}
    assert first == again
    league = sinks.read_csv(spark, os.path.join(out, "capital_by_position_year"), schemas.LEAGUE_MART)
    assert_same_rows(league.collect(), queries.capital_by_position_year(spark, root).collect())
    team = sinks.read_csv(spark, os.path.join(out, "capital_by_position_team_year"), schemas.TEAM_MART)
    assert_same_rows(team.collect(), queries.capital_by_position_team_year(spark, root).collect())
    wins = sinks.read_csv(spark, os.path.join(out, "win_pct_season"), schemas.WIN_TABLE)
    assert_same_rows(wins.collect(), queries.win_pct_season(spark, root).collect())
    audit = jobs.read_audit(spark, os.path.join(out, "contracts_missing_history"))
    assert_same_rows(audit.collect(), queries.contracts_missing_history(spark, root).collect(),
                     ordered=True)
    assert first == {"capital_by_position_year": league.count(),
                     "capital_by_position_team_year": team.count(),
                     "win_pct_season": wins.count(), "contracts_missing_history": audit.count()}
    report = jobs.cap_focus_report(spark, root, out=out)
    assert_same_rows(report.collect(), queries.cap_focus_breakdown(spark, root).collect(),
                     ordered=True)


def test_exports(spark, tmp_path):
    root = data_dir("odd")
    audit = jobs.contracts_audit_export(spark, root, out=str(tmp_path / "a"))
    assert_same_rows(audit.collect(), queries.contracts_missing_history(spark, root).collect(),
                     ordered=True)
    wins = jobs.win_pct_export(spark, root, out=str(tmp_path / "w"))
    assert_same_rows(wins.collect(), queries.win_pct_season(spark, root).collect())


def test_season_records_can_be_written(spark, tmp_path):
    before = spark.conf.get("spark.sql.caseSensitive")
    cases.schedules(spark).write.parquet(str(tmp_path / "in/schedules.parquet"))
    cases.wins_teams(spark).write.parquet(str(tmp_path / "in/wins_teams.parquet"))
    records = queries.team_season_records(spark, str(tmp_path / "in"))
    records.write.parquet(str(tmp_path / "records"))
    back = records.sparkSession.read.parquet(str(tmp_path / "records"))
    assert back.columns == ["team", "season", "Team", "wins", "losses", "ties", "games"]
    assert sorted(map(str, back.collect())) == sorted(map(str, records.collect()))
    assert spark.conf.get("spark.sql.caseSensitive") == before


def test_contract_years_stream_batches_and_restart(spark, tmp_path):
    root = _split_folder(spark, tmp_path, "contracts", parts=4)
    out = str(tmp_path / "stream")
    got = contracts_stream.contract_years_stream(spark, root, out, max_files_per_trigger=1)
    expected = queries.contract_years(spark, data_dir("odd")).collect()
    assert_same_rows(got.collect(), expected)
    again = contracts_stream.contract_years_stream(spark, root, out, max_files_per_trigger=1)
    assert_same_rows(again.collect(), expected)


def test_cap_allocation_stream_batches_and_restart(spark, tmp_path):
    root = _split_folder(spark, tmp_path, "contracts", parts=3)
    out = str(tmp_path / "stream")
    got = contracts_stream.cap_allocation_stream(spark, root, out, max_files_per_trigger=1)
    expected = queries.cap_allocation(spark, data_dir("odd")).collect()
    assert_same_rows(got.collect(), expected)
    again = contracts_stream.cap_allocation_stream(spark, root, out, max_files_per_trigger=1)
    assert_same_rows(again.collect(), expected)


def test_schedules_upsert_stream_any_order(spark, tmp_path):
    root = _split_folder(spark, tmp_path, "schedules", parts=4, shuffle=True)
    out = str(tmp_path / "stream")
    got = schedules_stream.schedules_upsert_stream(spark, root, out, max_files_per_trigger=1)
    expected = queries.schedules_latest(spark, data_dir("odd"))
    assert got.count() == expected.count()
    joined = got.alias("g").join(expected.alias("e"), "game_id")
    assert joined.where(F.col("g.loaded_at") != F.col("e.loaded_at")).count() == 0
    again = schedules_stream.schedules_upsert_stream(spark, root, out, max_files_per_trigger=1)
    assert again.count() == expected.count()


def test_win_pct_stream_batches_and_restart(spark, tmp_path):
    root = _split_folder(spark, tmp_path, "schedules", parts=3)
    out = str(tmp_path / "stream")
    got = schedules_stream.win_pct_stream(spark, root, out, max_files_per_trigger=1)
    expected = queries.win_pct_season(spark, data_dir("odd")).collect()
    assert_same_rows(got.collect(), expected)
    again = schedules_stream.win_pct_stream(spark, root, out, max_files_per_trigger=1)
    assert_same_rows(again.collect(), expected)


def _staged_folder(spark, tmp_path, table, parts):
    """The odd tables with ``table`` as a folder; returns the folder and its part files, held back."""
    root = _split_folder(spark, tmp_path, table, parts)
    folder = os.path.join(root, f"{table}.parquet")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    held = tmp_path / "held"
    held.mkdir()
    for name in files[len(files) // 2:]:
        os.rename(os.path.join(folder, name), held / name)
    return root, folder, held


def _release(folder, held):
    for name in sorted(os.listdir(held)):
        os.rename(held / name, os.path.join(folder, name))


def test_streams_resume_after_a_stop_with_new_files(spark, tmp_path):
    root, folder, held = _staged_folder(spark, tmp_path, "contracts", parts=4)
    out_years, out_alloc = str(tmp_path / "years"), str(tmp_path / "alloc")
    contracts_stream.contract_years_stream(spark, root, out_years, max_files_per_trigger=1)
    contracts_stream.cap_allocation_stream(spark, root, out_alloc, max_files_per_trigger=1)
    _release(folder, held)
    years = contracts_stream.contract_years_stream(spark, root, out_years, max_files_per_trigger=1)
    alloc = contracts_stream.cap_allocation_stream(spark, root, out_alloc, max_files_per_trigger=1)
    assert_same_rows(years.collect(), queries.contract_years(spark, data_dir("odd")).collect())
    assert_same_rows(alloc.collect(), queries.cap_allocation(spark, data_dir("odd")).collect())


def test_win_stream_resumes_after_a_stop_with_new_files(spark, tmp_path):
    root, folder, held = _staged_folder(spark, tmp_path, "schedules", parts=4)
    out = str(tmp_path / "wins")
    schedules_stream.win_pct_stream(spark, root, out, max_files_per_trigger=1)
    _release(folder, held)
    wins = schedules_stream.win_pct_stream(spark, root, out, max_files_per_trigger=1)
    assert_same_rows(wins.collect(), queries.win_pct_season(spark, data_dir("odd")).collect())


def test_focus_report_runs_the_refresh_when_nothing_was_written(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "fresh")
    report = jobs.cap_focus_report(spark, root, year=2018, position="QB", out=out)
    expected = queries.cap_focus_breakdown(spark, root, year=2018, position="QB")
    assert_same_rows(report.collect(), expected.collect(), ordered=True)
    assert os.path.exists(os.path.join(out, "capital_by_position_team_year", "_SUCCESS"))
