"""Date ranges and the reporting calendar."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range is reversed: {self.first} is after {self.last}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse a range such as ``2021-01-01:2021-03-31``."""
        first, _, last = text.partition(":")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def from_offsets(cls, origin: date, lo: int, hi: int) -> DayRange:
        """Build the range from ``lo`` to ``hi`` days after ``origin``."""
        return cls(origin + timedelta(days=lo), origin + timedelta(days=hi))

    @classmethod
    def month_of(cls, day: date) -> DayRange:
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def choose(self, lo: int, hi: int) -> DayRange:
        """Return the subrange between two day offsets, both of which must be within this range."""
        if not (0 <= lo < len(self) and 0 <= hi < len(self)):
            raise ValueError(
                f"offsets {lo} and {hi} must lie within 0 to {len(self) - 1}"
            )
        return DayRange.from_offsets(self.first, lo, hi)


# The reporting year: the default date range, and the origin of day offsets.
CALENDAR = DayRange(date(2021, 1, 1), date(2021, 12, 31))
