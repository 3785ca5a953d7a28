"""The command line writes a query's result and runs the load job."""

from __future__ import annotations

import os

from capledger.__main__ import main, query_functions
from capledger.plans import queries
from capledger.sources import schemas, sinks
from tests.conftest import assert_same_rows, data_dir


def test_lists_every_query_function():
    names = set(query_functions())
    assert {"win_pct_season", "cap_allocation", "capital_by_position_team_year"} <= names
    assert not any(n.startswith("_") for n in names)


def test_query_to_csv_and_refresh(spark, tmp_path):
    root = data_dir("odd")
    main(["query", "win_pct_season", root, "--out", str(tmp_path / "wins"), "--format", "csv"])
    written = sinks.read_csv(spark, str(tmp_path / "wins"), schemas.WIN_TABLE)
    assert_same_rows(written.collect(), queries.win_pct_season(spark, root).collect())
    main(["refresh", root, "--out", str(tmp_path / "refresh")])
    for name in ("capital_by_position_year", "capital_by_position_team_year",
                 "contracts_missing_history", "win_pct_season"):
        assert os.path.exists(tmp_path / "refresh" / name / "_SUCCESS")
