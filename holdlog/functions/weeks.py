"""Week numbers and labels.

Two numbering schemes are used. For *Monday weeks*, week 1 starts on the year's first Monday and earlier
days are week 0. For *ISO weeks*, week 1 contains the year's first Thursday. The schemes differ by
one in years that start on a Tuesday, Wednesday or Thursday.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofyear,
    expr,
    extract,
    floor,
    format_string,
    lit,
    trunc,
    weekday,
    weekofyear,
)

from holdlog.functions.clock import SECONDS_PER_DAY, local_date

# Number of recent years for which a week filter without a year builds epoch ranges for Parquet data
# skipping. Rows from other years are always scanned, then checked against the same exact predicate.
_SKIPPABLE_YEARS = 10


def monday_week(date: Column) -> Column:
    """Return the Monday week number (0 to 53)."""
    return floor((dayofyear(date) + 6 - weekday(date)) / 7).cast("int")


def iso_year(date: Column) -> Column:
    """Return the date's ISO week-numbering year."""
    return extract(lit("YEAROFWEEK"), date)


def iso_week_columns(epoch: Column, zone: str) -> dict[str, Column]:
    """Return the `iso_year` and `iso_week` expressions for an epoch in `zone`, for use with `withColumns`."""
    date = local_date(epoch, zone)
    return {"iso_year": iso_year(date), "iso_week": weekofyear(date)}


def week_label(year: Column, week: Column) -> Column:
    """Format a year and week as a label, e.g. '2025-w07'."""
    return format_string("%d-w%02d", year, week)


def week_start(epoch: Column, zone: str) -> Column:
    """Return the Monday on or before the epoch's date in `zone`."""
    return trunc(local_date(epoch, zone), "week")


def previous_monday(date: Column) -> Column:
    """Return the latest Monday strictly before the date."""
    return trunc(date_sub(date, 1), "week")


@dataclass(frozen=True)
class Week:
    """A reporting week. If `year` is None, it matches that week number in every year."""

    number: int
    year: int | None = None
    iso: bool = False

    def __post_init__(self) -> None:
        min_week = 1 if self.iso else 0
        if not min_week <= self.number <= 53:
            raise ValueError(
                f"week number must be from {min_week} to 53, not {self.number}"
            )

    def contains(self, epoch_column: str, zone: str) -> Column:
        """Return whether the epoch falls in this week in `zone`, in a form that supports predicate pushdown."""
        date = local_date(col(epoch_column), zone)
        week_fn, year_fn = (weekofyear, iso_year) if self.iso else (monday_week, F.year)
        exact_match = week_fn(date) == self.number
        if self.year is not None:
            exact_match &= year_fn(date) == self.year
        return self._is_near(epoch_column) & exact_match

    def _is_near(self, epoch_column: str) -> Column:
        """Build a coarse range filter around the week. Unlike date arithmetic, it allows Parquet data skipping."""
        current_year = dt.date.today().year
        years = (
            range(current_year - _SKIPPABLE_YEARS + 1, current_year + 1)
            if self.year is None
            else [self.year]
        )
        week_starts = [_utc_midnight_epoch(self._monday(year)) for year in years]
        epoch = f"`{epoch_column}`"
        # Pad each range by one day on both sides to cover every time zone.
        predicates = [
            f"{epoch} >= {start - SECONDS_PER_DAY}L AND {epoch} <= {start + 8 * SECONDS_PER_DAY}L"
            for start in week_starts
        ]
        if self.year is None:
            predicates += [
                f"{epoch} < {week_starts[0]}L",
                f"{epoch} > {week_starts[-1]}L",
            ]
        return expr(" OR ".join(predicates))

    def _monday(self, year: int) -> dt.date:
        week_one_anchor = dt.date(year, 1, 4 if self.iso else 7)
        return week_one_anchor + dt.timedelta(
            weeks=self.number - 1, days=-week_one_anchor.weekday()
        )


def _utc_midnight_epoch(date: dt.date) -> int:
    return (date - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
