"""The four hand-made lookup sheets and size-checked broadcasting."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capledger.config import DEFAULT, AllocationConfig
from capledger.session import application_id
from capledger.sources.readers import read_table, table_path

# Row counts of lookup sheets, per application and path: the sheets are
# small hand-made files that a job does not rewrite while it runs.
_ROWS: dict[tuple[str, str], int] = {}


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    Beyond the bound the join falls back to a shuffle join, which adaptive
    execution may still turn into a broadcast from runtime sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame, bound: int, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when ``bound``, a proven upper limit of its rows, allows it."""
    return F.broadcast(df) if bound <= max_rows else df


class Lookups:
    """The lookup sheets of one folder, each read and counted on first use.

    A sheet is marked for broadcast only when its row count is within
    ``max_broadcast_rows``; otherwise joins with it fall back to shuffles.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: AllocationConfig = DEFAULT):
        self.spark, self.root, self.cfg = spark, root, cfg
        self._frames: dict[str, DataFrame] = {}

    def _sheet(self, name: str) -> DataFrame:
        df = self._read(name)
        return F.broadcast(df) if self.rows(name) <= self.cfg.max_broadcast_rows else df

    def _read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def rows(self, name: str) -> int:
        key = (application_id(self.spark), table_path(self.root, name))
        if key not in _ROWS:
            _ROWS[key] = self._read(name).count()
        return _ROWS[key]

    @cached_property
    def contract_positions(self) -> DataFrame:
        return self._sheet("contract_positions")

    @cached_property
    def draft_positions(self) -> DataFrame:
        return self._sheet("draft_positions")

    @cached_property
    def draft_teams(self) -> DataFrame:
        return self._sheet("draft_teams")

    @cached_property
    def wins_teams(self) -> DataFrame:
        return self._sheet("wins_teams")

    @property
    def draft_teams_rows(self) -> int:
        """Upper bound of distinct franchise numbers: the franchise sheet's row count."""
        return self.rows("draft_teams")

    @classmethod
    def load(cls, spark: SparkSession, root: str, cfg: AllocationConfig = DEFAULT) -> "Lookups":
        return cls(spark, root, cfg)


def load_lookup(spark: SparkSession, root: str, name: str,
                cfg: AllocationConfig = DEFAULT) -> DataFrame:
    """One lookup sheet, marked for broadcast when its row count allows it."""
    return Lookups(spark, root, cfg)._sheet(name)
