"""Study parameters: calendar, seasons, state, counties and age groups.

All defaults describe the study the library was built for; every query takes a
``Study`` so that another window, state or set of counties is a parameter change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four study age groups, in level order.
GROUPS: tuple[str, ...] = ("under 5", "5-19", "20-59", "60 above")

# Record age bands and the study group each one belongs to.
BAND_TO_GROUP: dict[str, str] = {
    "under 5": "under 5",
    "5-19": "5-19",
    "20-39": "20-59",
    "40-59": "20-59",
    "60 above": "60 above",
}

# Default study counties (ascending text order).
STUDY_COUNTIES: tuple[str, ...] = (
    "Alder County",
    "Birchmont County",
    "Cedar Fork County",
    "Dunmore County",
    "Elk Run County",
    "Fairhaven County",
    "Glenwick County",
    "Harrow County",
    "Ironvale County",
)


def season_of(year: int, month: int) -> str:
    """July-to-June season label of a month, such as ``2004/05``."""
    start = year if month >= 7 else year - 1
    return f"{start}/{(start + 1) % 100:02d}"


def _month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    months = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


@dataclass(frozen=True)
class Study:
    """Parameters shared by the panel, weight and model queries."""

    start: dt.date = dt.date(2004, 7, 1)
    end: dt.date = dt.date(2014, 6, 1)
    first_season: str = "2004/05"
    last_season: str = "2013/14"
    state: str = "36"
    counties: tuple[str, ...] = STUDY_COUNTIES
    groups: tuple[str, ...] = GROUPS
    band_to_group: dict[str, str] = field(default_factory=lambda: dict(BAND_TO_GROUP))

    @property
    def months(self) -> list[dt.date]:
        return _month_range(self.start, self.end)

    @property
    def n_months(self) -> int:
        return len(self.months)

    @property
    def seasons(self) -> list[str]:
        """Season labels from ``first_season`` to ``last_season`` inclusive."""
        a = int(self.first_season[:4])
        b = int(self.last_season[:4])
        return [f"{y}/{(y + 1) % 100:02d}" for y in range(a, b + 1)]

    @property
    def bands(self) -> list[str]:
        return list(self.band_to_group)

    @property
    def sorted_counties(self) -> list[str]:
        return sorted(self.counties)


DEFAULT_STUDY = Study()
