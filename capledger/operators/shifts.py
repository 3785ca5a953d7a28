"""The season in which a franchise changed most what it spends on a position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.columns import ratio


def cap_spending_shifts(cap_shares: DataFrame) -> DataFrame:
    """Best split of every (TeamID, position) series of cap shares into a time before and after.

    ``cap_shares`` has year, TeamID, position and cap_pct_team. A series has a value for each
    year in which the franchise has any; it is 0 where the position has none. Splitting a
    centred series after k of n values lowers its squared error by S * S * n / (k * (n - k)),
    S being the sum of the first k, so running sums try all splits at once. Series are at
    most as long as the study's seasons.
    """
    charged = cap_shares.where(F.col("cap_pct_team").isNotNull())
    seasons = charged.select("TeamID", "year").distinct()
    series = (charged.select("TeamID", "position").distinct().join(seasons, "TeamID")
              .join(charged.select("TeamID", "position", "year", "cap_pct_team"), ["TeamID", "position", "year"], "left")
              .withColumn("x", F.coalesce("cap_pct_team", F.lit(0.0))))
    whole = Window.partitionBy("TeamID", "position")
    before = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    centred = series.withColumn("n", F.count("x").over(whole)).withColumn("mean", F.avg("x").over(whole)).withColumn(
        "gap", F.col("x") - F.col("mean")).withColumn("equal", F.max(F.abs("gap")).over(whole) <= 1e-12 * F.max(F.abs("x")).over(whole))
    k, rest = F.count("x").over(before), F.col("n") - F.count("x").over(before)
    splits = centred.select(
        "TeamID", "position", "year", "n", "equal", F.sum(F.col("gap") * F.col("gap")).over(whole).alias("total"),
        ratio(F.pow(F.sum("gap").over(before), F.lit(2)) * F.col("n"), k * rest).alias("gain"),
        F.avg("x").over(before).alias("mean_before"),
        F.avg("x").over(whole.orderBy("year").rowsBetween(0, Window.unboundedFollowing)).alias("mean_after"))
    near_best = F.col("gain") >= F.max("gain").over(whole) - 1e-9 * F.col("total")
    best = F.min(F.when(F.col("near_best"), F.struct("year", "mean_before", "mean_after", ratio(F.col("gain"), F.col("total")).alias("explained"))))
    clear = (F.col("years") >= 3) & ~F.col("flat")
    return splits.withColumn("near_best", near_best).groupBy("TeamID", "position").agg(
        F.max("n").alias("years"), F.max("equal").alias("flat"), best.alias("best")).select(
        "TeamID", "position", "years", F.when(clear, F.col("best.year")).alias("shift_year"),
        *(F.when(clear, F.col(f"best.{name}")).alias(name) for name in ("mean_before", "mean_after", "explained")))
