"""Inputs are read with declared schemas and rejected when a required column is missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capledger.sources.readers import MissingColumnsError, read_contracts, read_table
from tests.conftest import data_dir


def test_missing_required_column_fails(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('odd')}/contracts.parquet").drop("cols")
    src.write.parquet(str(tmp_path / "contracts.parquet"))
    with pytest.raises(MissingColumnsError):
        read_contracts(spark, str(tmp_path))


def test_declared_schema_and_nan_on_entry(spark):
    contracts = read_contracts(spark, data_dir("odd"), history_fields="all")
    assert contracts.schema["cols"].dataType.elementType.fieldNames() == [
        "year", "team", "base_salary", "cap_number", "cap_percent"]
    assert contracts.where("isnan(guaranteed)").count() == 0
    picks = read_table(spark, data_dir("odd"), "draft_picks")
    assert picks.schema["pick"].dataType.simpleString() == "int"


def test_lookup_sheet_as_csv(spark, tmp_path):
    from capledger.sources.lookups import Lookups

    src = spark.read.parquet(f"{data_dir('sf0.01')}/draft_teams.parquet")
    src.coalesce(1).write.option("header", True).csv(str(tmp_path / "draft_teams.csv"))
    sheet = Lookups(spark, str(tmp_path)).draft_teams
    assert sheet.schema["TeamID"].dataType.simpleString() == "int"
    assert sorted(map(tuple, sheet.collect())) == sorted(map(tuple, src.collect()))
    src.drop("CapTeam").coalesce(1).write.option("header", True).csv(str(tmp_path / "bad" / "draft_teams.csv"))
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(tmp_path / "bad"), "draft_teams")


def test_chart_from_saved_html_files(spark, tmp_path):
    from capledger.operators import draft
    from capledger.sources.pages import read_html_files
    from tests import cases

    values = {p: f"{3000 - 10 * p:,}" for p in range(1, 257)}
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "chart.html").write_text(cases.chart_page(values, bold=True))
    (tmp_path / "pages" / "notes.html").write_text("<html><body>no table</body></html>")
    (tmp_path / "pages" / "readme.txt").write_text("not a page")
    pages = read_html_files(spark, str(tmp_path / "pages"))
    assert pages.count() == 2
    check = {r.url.rsplit("/", 1)[-1]: (r.has_table, r.chart_rows, r.complete)
             for r in draft.chart_page_check(pages).join(pages.select("page_id", "url"), "page_id")
             .collect()}
    assert check == {"chart.html": (True, 256, True), "notes.html": (False, 0, False)}
    chart_id = pages.where(F.col("url").endswith("chart.html")).first().page_id
    chart = {r.pick: r.fs_val for r in draft.pick_value_chart(pages, chart_id).collect()}
    assert chart[1] == 2990.0 and len(chart) == 256


def test_stream_rejects_missing_required_column(spark, tmp_path):
    from capledger.streaming.contracts_stream import contract_years_stream

    src = spark.read.parquet(f"{data_dir('odd')}/contracts.parquet").drop("otc_id")
    src.write.parquet(str(tmp_path / "contracts.parquet"))
    with pytest.raises(MissingColumnsError):
        contract_years_stream(spark, str(tmp_path), out=str(tmp_path / "out"))
