"""Whole jobs that read the inputs, write the published outputs and read them back.

Outputs go to ``out`` when given, otherwise to a folder per input folder
under the shared work folder (``spark.checkpoint.dir`` on a cluster).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from capledger.config import DEFAULT, AllocationConfig
from capledger.operators import contracts as cap
from capledger.operators import defects, marts, outcomes, study
from capledger.plans import queries
from capledger.plans.inputs import Inputs
from capledger.session import job_folder, saved
from capledger.sources import schemas, sinks

OUTPUT_ROWS_SCHEMA = StructType([StructField("output", StringType()),
                                 StructField("rows", LongType())])


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of ``job`` for the input folder ``root``."""
    return job_folder(spark, "outputs", job, root)


def _ordered_win_table(inp: Inputs) -> DataFrame:
    """The win table sorted by the abbreviation it was counted under, then year."""
    counts = outcomes.team_season_counts(outcomes.game_outcomes(inp.schedules, inp.cfg), inp.cfg)
    table = outcomes.win_pct_from_counts(counts, inp.lookups.wins_teams, inp.cfg)
    return table.orderBy(F.asc_nulls_last("abv"), "year").drop("abv")


def _write_audit(inp: Inputs, path: str) -> None:
    audit = cap.contracts_missing_history(inp.contracts_all, inp.cfg)
    sinks.write_parquet(audit, path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The written audit table in its stated order (cheapest guarantee first)."""
    return (spark.read.schema(schemas.CONTRACTS).parquet(path)
            .orderBy(F.asc_nulls_last("guaranteed"), F.asc("contract_id")))


def _run_together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions from driver threads and return their results.

    Spark schedules jobs submitted from several threads side by side, so
    independent writes share the executors instead of each leaving them
    idle during its last, narrow stages. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def allocation_refresh(spark: SparkSession, root: str, out: str | None = None,
                       cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Build and write both allocation marts, the audit list and the win table.

    The player-level cap allocation and the draft shares by position feed both
    marts, so each is computed once and kept in the shared checkpoint folder: the
    marts then start from those rows instead of recomputing the whole
    branch, and the lineage stays short. Independent writes run side by
    side. Returns (output, rows) read back from what was written.
    """
    out = out or output_dir(spark, "allocation_refresh", root)
    inp = Inputs(spark, root, cfg)
    lookups = inp.lookups
    # Read and size the lookup sheets before the threads start.
    for sheet in ("contract_positions", "draft_positions", "draft_teams", "wins_teams"):
        getattr(lookups, sheet)
    paths = {name: os.path.join(out, name) for name in (
        "capital_by_position_year", "capital_by_position_team_year",
        "contracts_missing_history", "win_pct_season")}
    allocation_rows, share_rows = inp.allocation, inp.position_shares
    win_table = _ordered_win_table(inp)
    allocation, shares, *_ = _run_together(
        lambda: saved(allocation_rows),
        lambda: saved(share_rows),
        lambda: _write_audit(inp, paths["contracts_missing_history"]),
        lambda: sinks.write_csv(win_table, paths["win_pct_season"]))

    # The marts are small (years x positions x franchises); they are written
    # in key order so the files read naturally.
    league = marts.capital_by_position_year(shares, allocation).orderBy("year", "position")
    team = (marts.capital_by_position_team_year(shares, allocation, lookups.draft_teams)
            .orderBy("year", "position", F.asc_nulls_last("team")))
    _run_together(lambda: sinks.write_csv(league, paths["capital_by_position_year"]),
                  lambda: sinks.write_csv(team, paths["capital_by_position_team_year"]))

    readers = {
        "capital_by_position_year":
            lambda: sinks.read_csv(spark, paths["capital_by_position_year"], schemas.LEAGUE_MART),
        "capital_by_position_team_year":
            lambda: sinks.read_csv(spark, paths["capital_by_position_team_year"], schemas.TEAM_MART),
        "contracts_missing_history":
            lambda: spark.read.parquet(paths["contracts_missing_history"]),
        "win_pct_season": lambda: sinks.read_csv(spark, paths["win_pct_season"], schemas.WIN_TABLE),
    }
    counts = _run_together(*[lambda read=read: read().count() for read in readers.values()])
    return spark.createDataFrame(list(zip(readers, counts)), OUTPUT_ROWS_SCHEMA)


def contracts_audit_export(spark: SparkSession, root: str, out: str | None = None,
                           cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Write the audit list of recent contracts without history; return it as read back.

    Parquet keeps the nested history column (always NULL here), which a
    CSV could not hold, and any Parquet reader can open the output.
    """
    out = out or output_dir(spark, "contracts_audit_export", root)
    path = os.path.join(out, "contracts_missing_history")
    _write_audit(Inputs(spark, root, cfg), path)
    return read_audit(spark, path)


def win_pct_export(spark: SparkSession, root: str, out: str | None = None,
                   cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Write the win table as CSV with a header and return it as read back."""
    out = out or output_dir(spark, "win_pct_export", root)
    path = os.path.join(out, "win_pct_season")
    sinks.write_csv(_ordered_win_table(Inputs(spark, root, cfg)), path)
    return sinks.read_csv(spark, path, schemas.WIN_TABLE)


def cap_focus_report(spark: SparkSession, root: str, year: int | None = None,
                     position: str | None = None, out: str | None = None,
                     cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The focus-year breakdown behind the stacked bar chart, from the written team mart.

    Reads the team mart CSV that :func:`allocation_refresh` wrote for the
    same input folder, running the refresh first when it has not been.
    """
    out = out or output_dir(spark, "allocation_refresh", root)
    path = os.path.join(out, "capital_by_position_team_year")
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
    except AnalysisException:
        allocation_refresh(spark, root, out, cfg)
    mart = sinks.read_csv(spark, path, schemas.TEAM_MART)
    return marts.cap_focus_breakdown(mart, year, position, cfg)


def resource_allocation_study(spark: SparkSession, root: str, out: str | None = None,
                              cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Relate win percentage to cap shares and draft capital; write the analysis table and the model.

    The model is fitted to the analysis table as written, so both outputs always
    belong together. Returns the model as read back.
    """
    out = out or output_dir(spark, "resource_allocation_study", root)
    table, model = os.path.join(out, "analysis"), os.path.join(out, "model")
    sinks.write_parquet(queries.study_analysis(spark, root), table)
    sinks.write_parquet(study.study_model(spark.read.parquet(table), cfg).coalesce(1), model)
    return spark.read.parquet(model)


def allocation_study_validation(spark: SparkSession, root: str, out: str | None = None,
                                cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Predict each season with the model of all other seasons; write the errors per year and overall."""
    out = out or output_dir(spark, "allocation_study_validation", root)
    predictions = study.left_out_predictions(saved(queries.study_analysis(spark, root)), cfg)
    sinks.write_parquet(study.prediction_errors(predictions).coalesce(1), os.path.join(out, "errors"))
    return predictions


def feed_defects_audit(spark: SparkSession, root: str, out: str | None = None,
                       cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Write the feed rows that distort the results, one table per feed; return their number per defect and season."""
    out = out or output_dir(spark, "feed_defects_audit", root)
    inp = Inputs(spark, root, cfg)
    tables = {"contract_years": defects.contract_year_defects(inp.contract_years, cfg),
              "schedules": defects.game_defects(inp.schedules, cfg),
              "draft_picks": defects.pick_defects(inp.draft_picks, cfg)}
    _run_together(*[lambda rows=rows, name=name: sinks.write_parquet(rows, os.path.join(out, name))
                    for name, rows in tables.items()])
    return defects.defect_counts(*(spark.read.parquet(os.path.join(out, name)) for name in tables))
