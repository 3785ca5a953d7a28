"""Parameters of the allocation study, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AllocationConfig:
    """Constants of the study, each overridable per call.

    The defaults describe the standard setup: seasons 2013-2024, a
    32-team league, a draft chart of eight pick/value column pairs and a
    default value of 190 points for picks the chart does not list.
    """

    first_year: int = 2013
    last_year: int = 2024
    # Label of the summary element that closes most cap histories.
    total_label: str = "Total"
    # Whole-value renames of cap-sheet team names: (former name, current name).
    team_aliases: tuple[tuple[str, str], ...] = (
        ("Redskins", "Commanders"),
        ("Washington", "Commanders"),
        ("Lancers", "Sentinels"),
        ("Capital City", "Sentinels"),
    )
    # Synthetic row that carries cap no listed player accounts for
    # (veteran, dead and unused cap).
    residual_position: str = "VDU"
    residual_player: str = "vet_deadcap_other_alloc"
    # Fixed divisor of league-level cap shares; teams are not counted.
    league_size: int = 32
    audit_min_year: int = 2013
    audit_excluded_year: int = 2025
    chart_pairs: int = 8
    chart_page_id: int = 1
    default_pick_value: float = 190.0
    regular_season: str = "REG"
    postseason_types: tuple[str, ...] = ("WC", "DIV", "CON", "SB")
    tie_label: str = "TIE"
    tie_weight: float = 0.5
    focus_year: int = 2017
    focus_position: str = "VDU"
    # Position groups, in the order the wide team table lists them.
    position_groups: tuple[str, ...] = (
        "QB", "RB", "WR", "TE", "OL", "DL", "LB", "DB", "K", "P", "LS",
    )
    # Largest row count a side may have to be broadcast to every executor.
    max_broadcast_rows: int = 2_000_000

    @property
    def season_count(self) -> int:
        return self.last_year - self.first_year + 1


DEFAULT = AllocationConfig()
