"""Declared-schema inputs of one folder, read once per entry point."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from capledger.config import DEFAULT, AllocationConfig
from capledger.operators import contracts as cap
from capledger.operators import draft
from capledger.sources import readers
from capledger.sources.lookups import Lookups


class Inputs:
    """Lazily read tables of ``root`` and the intermediate results built on them."""

    def __init__(self, spark: SparkSession, root: str, cfg: AllocationConfig = DEFAULT):
        self.spark, self.root, self.cfg = spark, root, cfg

    @cached_property
    def contracts(self) -> DataFrame:
        """Contracts with only the history fields the cap branch uses."""
        return readers.read_contracts(self.spark, self.root, history_fields="used")

    @cached_property
    def contracts_all(self) -> DataFrame:
        """Contracts with every column and nested field."""
        return readers.read_contracts(self.spark, self.root, history_fields="all")

    @cached_property
    def contract_deals(self) -> DataFrame:
        return readers.read_table(self.spark, self.root, "contract_deals")

    @cached_property
    def draft_picks(self) -> DataFrame:
        return readers.read_draft_picks(self.spark, self.root)

    @cached_property
    def schedules(self) -> DataFrame:
        return readers.read_schedules(self.spark, self.root)

    @cached_property
    def chart_pages(self) -> DataFrame:
        return readers.read_chart_pages(self.spark, self.root)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.load(self.spark, self.root, self.cfg)

    # Cap branch.
    @cached_property
    def contract_years(self) -> DataFrame:
        return cap.contract_years(self.contracts, self.cfg)

    @cached_property
    def clean_years(self) -> DataFrame:
        return cap.clean_contract_years(self.contract_years, self.lookups.contract_positions, self.cfg)

    @cached_property
    def split(self) -> DataFrame:
        return cap.split_cap_share(self.clean_years, self.cfg)

    @cached_property
    def residual(self) -> DataFrame:
        return cap.residual_cap(self.clean_years)

    @cached_property
    def allocation(self) -> DataFrame:
        return cap.cap_allocation_from(self.split, self.residual, self.cfg)

    @cached_property
    def franchise_allocation(self) -> DataFrame:
        """The allocation with franchise numbers as ``team``, whatever name a cap sheet used."""
        clean = cap.franchise_contract_years(self.contract_years, self.lookups.contract_positions,
                                             self.lookups.draft_teams, self.cfg)
        return cap.cap_allocation_from(cap.split_cap_share(clean, self.cfg), cap.residual_cap(clean), self.cfg)

    # Draft branch.
    @cached_property
    def chart(self) -> DataFrame:
        return draft.pick_value_chart(self.chart_pages, cfg=self.cfg)

    @cached_property
    def valued_picks(self) -> DataFrame:
        lk = self.lookups
        return draft.valued_draft_picks(self.draft_picks, self.chart, lk.draft_teams,
                                        lk.draft_positions, self.cfg)

    @cached_property
    def draft_shares(self) -> DataFrame:
        return draft.draft_capital_shares(self.valued_picks, self.lookups.draft_teams_rows, self.cfg)

    @cached_property
    def position_shares(self) -> DataFrame:
        """Draft shares per year, franchise and position group: all that the marts need."""
        return draft.draft_shares_by_position(self.valued_picks)
