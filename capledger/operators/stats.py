"""Statistics over the allocation tables: sketches and the study's regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from capledger.config import DEFAULT, AllocationConfig
from capledger.functions.columns import group_without_null_keys, ratio


def approx_players_by_team_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per team-year, plus exact row counts.

    The sketch merges partial states, so the cost stays one pass with a
    small shuffle however many rows a team-year holds.
    """
    return (clean.where(F.col("team").isNotNull() & F.col("otc_id").isNotNull())
            .groupBy("year", "team")
            .agg(F.approx_count_distinct("otc_id", rsd).cast("double").alias("players"),
                 F.count(F.lit(1)).alias("rows")))


def approx_cap_share_quantiles(allocation: DataFrame, accuracy: int = 10_000,
                               cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile of player cap shares.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most ``rows / accuracy``.
    """
    q = F.percentile_approx("cap_pct_team", [0.5, 0.9, 0.99], accuracy)
    share = F.col("cap_pct_team")
    grouped = group_without_null_keys(
        allocation, ["year", "position"],
        F.count(share).alias("rows"), q.alias("_q"),
        F.max(F.col("position") == F.lit(cfg.residual_position)).alias("_residual"))
    # Residual rows and groups without a player share are dropped after the
    # aggregation, for the same reason as the NULL keys.
    return (grouped.where(~F.col("_residual") & (F.col("rows") > 0))
            .select("year", "position", "rows",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def cap_concentration(allocation: DataFrame, placeholder_id: int = 0, bins: int = 1000) -> DataFrame:
    """How unevenly each team-year spreads its cap over its players: players and Gini coefficient.

    Rows without a player id, the residual among them, and those of the
    placeholder id take no part. A player's rank by share comes in three steps, so
    that no task has to sort a whole team-year: equal shares are counted together,
    shares fall into ``bins`` of equal width, and ranks within a bin start after
    all players of the bins below.
    """
    charged = allocation.where(F.col("team").isNotNull() & (F.col("otc_id") != placeholder_id) & F.col("cap_pct_team").isNotNull())
    players = charged.groupBy("year", "team", "otc_id").agg(F.sum("cap_pct_team").alias("share"))
    equal = players.groupBy("year", "team", "share").agg(F.count(F.lit(1)).alias("m")).withColumn(
        "bin", F.floor(F.col("share") * bins))
    team = Window.partitionBy("year", "team")
    below = equal.groupBy("year", "team", "bin").agg(F.sum("m").alias("_in_bin")).withColumn(
        "_below", F.sum("_in_bin").over(team.orderBy("bin")) - F.col("_in_bin")).drop("_in_bin")
    up_to = F.sum("m").over(Window.partitionBy("year", "team", "bin").orderBy("share"))
    # m players with ranks up to R have the mean rank R - (m - 1) / 2.
    ranked = equal.withColumn("_rank", up_to - (F.col("m") - 1) / 2).join(below, ["year", "team", "bin"])
    weighted = F.col("m") * F.col("share")
    sums = ranked.groupBy("year", "team").agg(F.sum("m").alias("players"), F.sum(weighted).alias("_total"),
                                              F.sum(weighted * (F.col("_rank") + F.col("_below"))).alias("_ranked"))
    n, total = F.col("players"), F.col("_total")
    return sums.select("year", "team", "players", ratio(2 * F.col("_ranked") - (n + 1) * total, n * total).alias("gini"))


def cap_concentration_vs_wins(concentration: DataFrame, win_table: DataFrame) -> DataFrame:
    """Each team-year's players and Gini coefficient next to its win percentage, names compared exactly."""
    wins = win_table.select(F.col("year").alias("_year"), F.col("Team").alias("_name"), "win_pct")
    return concentration.join(wins, (F.col("year") == F.col("_year")) & (F.col("team") == F.col("_name"))).select(
        "year", "team", "players", "gini", "win_pct")


REGRESSION_SCHEMA = StructType([
    StructField("term", StringType()), StructField("coefficient", DoubleType()),
    StructField("n_rows", LongType()), StructField("r2", DoubleType()),
])


def least_squares(spark: SparkSession, rows: DataFrame, label: str,
                  features: list[str]) -> DataFrame:
    """Ordinary least squares with an intercept, minimum-norm when not unique.

    Spark sums the Gram matrix X'X, X'y, y'y and the row count in one
    aggregation over the rows; only that (k+1) x (k+1) summary reaches the
    driver, where a pseudo-inverse gives the minimum-norm solution; the
    residual and total sums of squares follow from the same summary, so
    the rows are read once.
    """
    terms = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    names = ["intercept"] + list(features)
    k = len(terms)
    y = F.col(label).cast("double")
    sums = [F.sum(terms[i] * terms[j]).alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(terms[i] * y).alias(f"b_{i}") for i in range(k)]
    sums += [F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.count(F.lit(1)).alias("n")]
    summary = rows.agg(*sums).first()
    n = int(summary["n"])
    if n == 0:
        coef = np.full(k, np.nan)
        r2 = None
    else:
        gram = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                gram[i, j] = gram[j, i] = summary[f"g_{i}_{j}"]
        xty = np.array([summary[f"b_{i}"] for i in range(k)])
        coef = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ xty
        rss = float(summary["syy"] - 2.0 * coef @ xty + coef @ gram @ coef)
        tss = float(summary["syy"] - summary["sy"] * summary["sy"] / n)
        r2 = None if tss <= 0 else 1.0 - max(rss, 0.0) / tss
    data = [(name, None if np.isnan(c) else float(c), n, r2) for name, c in zip(names, coef)]
    return spark.createDataFrame(data, REGRESSION_SCHEMA)


def win_pct_cap_regression(spark: SparkSession, analysis: DataFrame,
                           cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """Win percentage on cap shares of the eleven position groups, with an intercept.

    Residual and unmapped shares are left out: with them the shares of a
    team-year sum to 1 and the design would be collinear with the intercept.
    """
    features = [f"cap_{g.lower()}" for g in cfg.position_groups]
    return least_squares(spark, analysis, "win_pct", features)
