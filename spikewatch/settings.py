"""Monitor configuration: series keys, windows, baseline length and spike threshold."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

# The columns that identify a series, and the month-to-date window lengths in days.
SERIES_KEYS = ("product", "issue_type")
STANDARD_WINDOWS = (7, 14, 21, 28)
FULL_MONTH_DAYS = 31


@dataclass(frozen=True)
class MonitorSettings:
    """Parameters shared by every scoring job.

    Attributes:
        keys: Columns that identify a series.
        windows: Month-to-date window lengths. Window ``n`` covers days 1 to ``n`` of a month.
        history_months: Number of prior months in the baseline.
        threshold: Minimum z-score that counts as a spike.
    """

    keys: tuple[str, ...] = SERIES_KEYS
    windows: tuple[int, ...] = STANDARD_WINDOWS
    history_months: int = 18
    threshold: float = 2.0

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("keys must name at least one column")
        if not self.windows or not all(
            1 <= days <= FULL_MONTH_DAYS for days in self.windows
        ):
            raise ValueError(
                f"windows must lie between 1 and {FULL_MONTH_DAYS} days: {self.windows}"
            )
        if len(set(self.windows)) != len(self.windows):
            raise ValueError(f"windows must not repeat: {self.windows}")
        if self.history_months < 1:
            raise ValueError(
                f"history_months must be at least 1: {self.history_months}"
            )
        if not 0 < self.threshold < math.inf:
            raise ValueError(f"threshold must be finite and above 0: {self.threshold}")

    def active_windows(self, as_of: date) -> tuple[int, ...]:
        """Return the windows complete on ``as_of``, or one window of the elapsed days if none is."""
        return tuple(days for days in sorted(self.windows) if days <= as_of.day) or (
            as_of.day,
        )

    def widest_window(self, as_of: date) -> int:
        """Return the longest window that is active on ``as_of``."""
        return self.active_windows(as_of)[-1]


DEFAULT_SETTINGS = MonitorSettings()
