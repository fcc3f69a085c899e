"""Thresholds and award scope for the audit tests."""

from dataclasses import dataclass, fields
from datetime import date

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for one audit. Percentages and dollar values are compared as exact decimals."""

    # Concentration: the percentage of recipients treated as top vendors, and the risk tier cutoffs.
    top_vendor_pct: float = 5.0
    high_share_pct: float = 5.0
    medium_share_pct: float = 2.0

    # Duplicates: both thresholds are inclusive.
    duplicate_days: int = 30
    duplicate_pct: float = 2.0

    # Timing: the last month of the fiscal year, and the start and end hours of the night window.
    year_end_month: int = 9
    night_start_hour: int = 22
    night_end_hour: int = 6

    # Benford's law: allowed deviation per digit in percentage points, and the minimum segment size.
    benford_points: float = 3.0
    benford_min_entries: int = 100

    # Amounts, in dollars.
    round_unit: float = 1000.0
    match_tolerance: float = 0.01
    approval_limit: float = 10000.0
    approval_band: float = 500.0

    # Split purchases: the window, in calendar days, over which a buyer's orders are summed.
    split_window_days: int = 7

    # Outliers: an invoice vs. the vendor's next largest, and an award vs. its initial amount.
    relative_size_factor: float = 10.0
    award_growth_pct: float = 50.0

    # Ledger: the days on either side of month end within which reversals are matched, and the
    # share of both accounts' documents below which an account pair is flagged as unusual.
    reversal_days: int = 5
    unusual_pair_pct: float = 2.0

    def __post_init__(self) -> None:
        for field in fields(self):
            if not getattr(self, field.name) >= 0:
                raise ValueError(f"{field.name} must not be negative")
        rules = {
            "top_vendor_pct must be at most 100": self.top_vendor_pct <= 100,
            "medium_share_pct must not exceed high_share_pct": (
                self.medium_share_pct <= self.high_share_pct
            ),
            "duplicate_pct must be below 100": self.duplicate_pct < 100,
            "year_end_month must be from 1 to 12": 1 <= self.year_end_month <= 12,
            "the night must span midnight": self.night_end_hour
            < self.night_start_hour
            <= 24,
            "round_unit must be at least a cent": self.round_unit >= 0.01,
            "split_window_days must be at least 1": self.split_window_days >= 1,
            "reversal_days must be from 1 to 14": 1 <= self.reversal_days <= 14,
        }
        for message, is_valid in rules.items():
            if not is_valid:
                raise ValueError(message)


@dataclass(frozen=True)
class AwardScope:
    """The audit population: prime awards filtered by agency, award type and last-modified date."""

    agency: str = "Department of Strategic Works"
    type_codes: tuple[str, ...] = ("A", "B", "C", "D")
    first_day: date = date(2022, 10, 1)
    last_day: date = date(2024, 9, 30)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError("last_day must not be before first_day")


DEFAULTS = Thresholds()
DEFAULT_SCOPE = AwardScope()
