"""The study's model: win percentage of a team-season on its cap shares and draft capital.

Least squares needs only the triangular factor of the rows, whose size is that of the
model, not of the data. Tasks factor their rows, per year or team where a job leaves
some out, and factors are joined by factoring them again. Unlike sums of products,
factors keep the full precision of the rows, so features that depend on each other are
told from those that are merely alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig

ZERO_SHARE = 1e-11  # of the largest singular value: a direction below it has no data behind it
MODEL_FIELDS = "term string, coefficient double, std_error double, n_rows long, r2 double"


def study_features(cfg: AllocationConfig = DEFAULT) -> list[str]:
    """The model's features: cap and draft share of each position group."""
    return [f"{side}_{group.lower()}" for side in ("cap", "draft") for group in cfg.position_groups]


def analysis_table(allocation_vs_wins: DataFrame, drafts: DataFrame) -> DataFrame:
    """Each team-season's win percentage, cap shares and draft capital of the same year (0 without a pick)."""
    shares = [name for name in drafts.columns if name.startswith("draft_") and name not in ("draft_pct_lg", "draft_unmapped")]
    return allocation_vs_wins.join(drafts.select("year", "team", *shares), ["year", "team"], "left").select(
        *allocation_vs_wins.columns, *(F.coalesce(name, F.lit(0.0)).alias(name) for name in shares))


def _factor(rows: np.ndarray) -> np.ndarray:
    """Square triangular factor of rows of an intercept, the features and the label."""
    factor = np.linalg.qr(rows, mode="r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def factors(rows: DataFrame, features: list[str], label: str = "win_pct", by: str | None = None) -> dict[str | None, np.ndarray]:
    """The factor of all rows, or of those with each value of ``by``; there should be few such values."""
    size = len(features) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column(0).to_pylist(), dtype=object)
            matrix = np.column_stack([np.ones(batch.num_rows), *(column.to_numpy(zero_copy_only=False) for column in batch.columns[1:])])
            found = {key: _factor(matrix[keys == key]).ravel().tolist() for key in dict.fromkeys(keys.tolist())}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.list_(pa.float64()))],
                                             names=["key", "factor"])

    key = F.lit("") if by is None else F.col(by).cast("string")
    parts: dict[str, list[np.ndarray]] = {}
    for row in rows.select(key.alias("key"), *(F.col(name).cast("double") for name in (*features, label))).mapInArrow(
            run, "key string, factor array<double>").collect():
        parts.setdefault(row.key, []).append(np.array(row.factor).reshape(size, size))
    return {key: joined(found, size) for key, found in sorted(parts.items())}


def joined(parts: Iterable[np.ndarray], size: int) -> np.ndarray:
    """The factor of the rows behind all ``parts``."""
    return _factor(np.vstack([*parts, np.zeros((1, size))]))


def coefficients(factor: np.ndarray) -> tuple[np.ndarray, int]:
    """Least-squares coefficients, the shortest ones if several fit equally well, and the rank."""
    found, _, rank, _ = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=ZERO_SHARE)
    return found, int(rank)


def fitted_model(factor: np.ndarray, n_rows: int, features: list[str]) -> list[tuple]:
    """One (term, coefficient, std_error, n_rows, r2) per term."""
    found, rank = coefficients(factor)
    terms = len(features) + 1
    # The first column is the intercept, so what is left of the label below the first row is its spread about the mean.
    lost, total = float(((factor[:, :-1] @ found - factor[:, -1]) ** 2).sum()), float((factor[1:, -1] ** 2).sum())
    r2 = None if total <= 1e-24 * (factor[:, -1] ** 2).sum() else 1 - lost / total
    errors: list[float | None] = [None] * terms
    if n_rows > terms and rank == terms:
        inverse = np.linalg.inv(factor[:terms, :terms])
        errors = np.sqrt((inverse**2).sum(axis=1) * lost / (n_rows - terms)).tolist()
    return [(term, float(value), error, n_rows, r2) for term, value, error in zip(["intercept", *features], found, errors)]


def study_model(analysis: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """The model fitted to the analysis table; an empty table gives zero coefficients."""
    features = study_features(cfg)
    factor = joined(factors(analysis, features).values(), len(features) + 2)
    return analysis.sparkSession.createDataFrame(fitted_model(factor, analysis.count(), features), MODEL_FIELDS)


def left_out_predictions(analysis: DataFrame, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each team-season's win percentage as the model of all other years predicts it, next to their mean."""
    features = study_features(cfg)
    by_year = factors(analysis, features, by="year")
    models = []
    for year in by_year:
        others = joined((factor for other, factor in by_year.items() if other != year), len(features) + 2)
        known = len(by_year) > 1
        models.append((int(year), coefficients(others)[0].tolist() if known else None, float(others[0, -1] / others[0, 0]) if known else None))
    fitted = F.broadcast(analysis.sparkSession.createDataFrame(models, "year int, model array<double>, baseline double"))  # a row per year
    predicted = F.col("model")[0]
    for place, name in enumerate(features, 1):
        predicted = predicted + F.col("model")[place] * F.col(name)
    return analysis.join(fitted, "year").select("year", "team", "win_pct", predicted.alias("predicted"), "baseline")


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Rows and root mean squared errors per year, and over all years where ``year`` is NULL."""
    def error(name: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("win_pct"), F.lit(2)))).alias(f"rmse_{name}")

    summed = predictions.rollup("year").agg(F.count(F.lit(1)).alias("rows"), error("predicted"), error("baseline"))
    return summed.where("rows > 0")


def coefficient_intervals(analysis: DataFrame, seed: int = 0, resamples: int = 4000, cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Each coefficient with the range that holds it in 95 % of resamples of whole teams.

    A resample draws as many teams as there are, with repeats, each with all its seasons.
    Spark shares out the resamples; each draws from its own number and the seed, so the
    result doesn't depend on how they or the rows are divided.
    """
    spark: SparkSession = analysis.sparkSession
    features = study_features(cfg)
    size, terms = len(features) + 2, ["intercept", *features]
    teams = list(factors(analysis, features, by="team").values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for number in batch.column("id").to_pylist():
                drawn = np.bincount(np.random.default_rng([seed, number]).integers(0, len(teams), len(teams)), minlength=len(teams)) if teams else []
                fits.append(coefficients(joined((np.sqrt(times) * factor for times, factor in zip(drawn, teams) if times), size))[0])
            values = np.array(fits).reshape(-1, len(terms))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in values.T], names=terms)

    fits = spark.range(resamples).mapInArrow(run, ", ".join(f"{term} double" for term in terms))
    ends = fits.agg(*(F.percentile(term, F.array(F.lit(0.025), F.lit(0.975))).alias(term) for term in terms)).first()
    whole = coefficients(joined(teams, size))[0].tolist()
    return spark.createDataFrame([(term, value, *ends[term]) for term, value in zip(terms, whole)],
                                 "term string, coefficient double, lower double, upper double")
