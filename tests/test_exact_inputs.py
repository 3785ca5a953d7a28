"""Cases in which a small slip would silently change results."""

from __future__ import annotations

import html
import os

import pytest
from pyspark.sql import functions as F

from capledger.functions.columns import strict_int
from capledger.functions.html import cell_text, table_rows, first_table
from capledger.operators import marts
from capledger.plans import queries
from capledger.session import job_folder
from capledger.sources import readers, sinks
from capledger.streaming import schedules_stream
from tests.conftest import assert_same_rows, data_dir

REFERENCES = ["&#x00027;", "&#128512;", "&#x1F600;", "&eacute;", "&euro;", "&frac12;", "&#38;amp;", "&amp;lt;", "&#150;",
              "&notit;", "&AMP", "a & b", "&unknown;", "&#xD800;", "&#0;", "&#99999999999;", "x&#39", "&", "&#;", "&#1;"]


def test_references_decode_once_and_as_the_standard_says(spark):
    rows = spark.createDataFrame([(t,) for t in REFERENCES], "t string").select("t", cell_text(F.col("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == {t: html.unescape(t).strip() for t in REFERENCES}


def test_comments_hold_no_text(spark):
    page = "<!-- <table><tr><td>0</td></tr></table> --><table><tr><td>1<!-- a > b </td> --></td></tr></table>"
    row = spark.createDataFrame([(page,)], "h string").select(table_rows(first_table(F.col("h"))).alias("rows")).first()
    assert row.rows == [["1"]]


def test_years_with_a_line_end_are_no_numbers(spark):
    rows = spark.createDataFrame([("2017",), ("2017\n",), ("-5",)], "t string").select(strict_int(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [2017, None, -5]


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" Bears ",), ("Lions",)], "team string")
    sinks.write_csv(rows, str(tmp_path / "teams"))
    assert_same_rows(sinks.read_csv(spark, str(tmp_path / "teams"), rows.schema).collect(), rows.collect())


@pytest.mark.parametrize("table, column", [("contracts", "year_signed"), ("contracts", "guaranteed"),
                                           ("schedules", "game_id"), ("schedules", "loaded_at")])
def test_a_missing_column_is_an_error(spark, tmp_path, table, column):
    spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet")).drop(column).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(Exception, match=column):
        readers.read_table(spark, str(tmp_path), table)


def test_job_folder_of_a_url_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = job_folder(spark, "outputs", "job", "hdfs://store/tables")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "outputs", "job", "hdfs://store/tables") == before


def test_games_survive_a_stop_while_a_batch_is_written(spark, tmp_path):
    """The last batch is played again after its output was lost halfway; a game also moves season."""
    columns = spark.read.parquet(os.path.join(data_dir("odd"), "schedules.parquet")).columns
    games = queries.schedules_latest(spark, data_dir("odd")).select(columns).limit(3).collect()
    old = [games[0].asDict() | {"season": 2015}, games[1].asDict(), games[2].asDict()]
    new = games[0].asDict() | {"season": 2016, "loaded_at": F.lit("2030-01-01").cast("timestamp")}
    schema = queries.schedules_latest(spark, data_dir("odd")).select(columns).schema
    root, out = tmp_path / "in", str(tmp_path / "out")
    folder = str(root / "schedules.parquet")
    spark.createDataFrame(old, schema).coalesce(1).write.parquet(folder)
    schedules_stream.schedules_upsert_stream(spark, str(root), out)
    moved = spark.createDataFrame([games[0].asDict() | {"season": 2016}], schema).withColumn("loaded_at", new["loaded_at"])
    moved.coalesce(1).write.mode("append").parquet(folder)
    schedules_stream.schedules_upsert_stream(spark, str(root), out)
    commits = os.path.join(out, "checkpoint", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    lost = os.path.join(out, "games", "version=1")
    for place, _, names in os.walk(lost):
        for name in names:
            os.remove(os.path.join(place, name))
    again = schedules_stream.schedules_upsert_stream(spark, str(root), out)
    assert_same_rows(again.select(columns).collect(), queries.schedules_latest(spark, str(root)).select(columns).collect())
    assert again.count() == 3


def test_draft_capital_meets_its_own_and_later_seasons(spark):
    shares = spark.createDataFrame(
        [(2014, "Bears", "QB", 0.25), (2014, "Bears", None, 0.125), (2014, "Bears", "QB", 0.25), (2015, None, "QB", 0.5)],
        "year int, CapTeam string, position string, draft_pct_lg double")
    wins = spark.createDataFrame([(2013, 0.1, "Bears"), (2014, 0.5, "Bears"), (2016, 0.75, "Bears"), (2016, 0.9, None)],
                                 "year int, win_pct double, Team string")
    got = marts.win_pct_vs_draft_capital(shares, wins).select(
        "year", "team", "season", "draft_pct_lg", "draft_qb", "draft_wr", "draft_unmapped", "win_pct").collect()
    assert_same_rows(got, [(2014, "Bears", 2014, 0.625, 0.5, 0.0, 0.125, 0.5), (2014, "Bears", 2016, 0.625, 0.5, 0.0, 0.125, 0.75)])
