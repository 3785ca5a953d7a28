"""Who a contract belongs to: players behind placeholder ids, and deals published more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def placeholder_player_matches(contracts: DataFrame, contract_positions: DataFrame,
                               placeholder_id: int = 0) -> DataFrame:
    """The known player that each contract without a real player id belongs to, by name and position group.

    Names are compared without letter case and outer spaces. A name that one
    known player carries settles the match; of several players, the one that
    has also played in a position group of the contract does. Players are
    counted per name, and per name and position code, before contracts meet
    them, so a contract stays one row however common its name is.
    """
    named = contracts.select("contract_id", "otc_id", F.lower(F.trim("player")).alias("name"),
                             F.col("position").alias("code"))
    is_known = F.coalesce(F.col("otc_id") != placeholder_id, F.lit(False))
    known = named.where(is_known)
    players = known.select("name", "otc_id").distinct()
    by_name = players.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"),
                                          F.min("otc_id").alias("_namesake"))

    # Codes of the sheet that have a group in common, each with itself too.
    groups = contract_positions.where(F.col("position_mapping").isNotNull()).select(
        F.col("contracts_data_position").alias("code"), F.col("position_mapping").alias("group"))
    alike = groups.join(groups.withColumnRenamed("code", "_played"), "group").select("code", "_played").distinct()
    played = known.select("otc_id", F.col("code").alias("_played")).distinct().join(alike, "_played")
    by_position = (players.join(played.select("otc_id", "code").distinct(), "otc_id")
                   .groupBy("name", "code")
                   .agg(F.count(F.lit(1)).alias("_fitting"), F.min("otc_id").alias("_fits")))

    matched = named.where(~is_known).join(by_name, "name", "left").join(by_position, ["name", "code"], "left")
    basis = (F.when(F.col("candidates").isNull(), "none").when(F.col("candidates") == 1, "name")
             .when(F.col("_fitting") == 1, "name_position").otherwise("ambiguous"))
    return matched.select(
        "contract_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), basis.alias("basis"),
        F.when(basis == "name", F.col("_namesake")).when(basis == "name_position", F.col("_fits"))
        .alias("matched_otc_id"))


def contract_latest(contracts: DataFrame, contract_deals: DataFrame) -> DataFrame:
    """The latest publication of each signed deal, with its ``deal_id``.

    ``contract_deals`` says which contracts are publications of one deal; a
    contract without a deal number there is a deal of its own. Only ids and
    dates are compared per deal; the wide contract rows are shuffled once.
    """
    numbered = contracts.select("contract_id", "loaded_at").join(
        contract_deals.where(F.col("deal_id").isNotNull()).select("contract_id", "deal_id"), "contract_id")
    latest = numbered.groupBy("deal_id").agg(
        F.max(F.struct("loaded_at", "contract_id"))["contract_id"].alias("_latest"))
    verdicts = numbered.join(latest, "deal_id").select(
        "contract_id", "deal_id", (F.col("contract_id") == F.col("_latest")).alias("_kept"))
    return (contracts.join(verdicts, "contract_id", "left")
            .where(F.coalesce("_kept", F.lit(True))).select(*contracts.columns, "deal_id"))
