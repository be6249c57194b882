"""Calendar arithmetic on dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Billing years outside this range are data entry errors.
FIRST_VALID_YEAR = 1900
LAST_VALID_YEAR = 2100


def month_start(year: str, month: str) -> Column:
    """Return the first day of the given month, or null if the year or month is out of range."""
    is_valid = f"{year} BETWEEN {FIRST_VALID_YEAR} AND {LAST_VALID_YEAR} AND {month} BETWEEN 1 AND 12"
    return expr(f"make_date(IF({is_valid}, {year}, NULL), {month}, 1)")


def truncate_to_month(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(CAST({time_col} AS date), 'month')")


def in_years(time_col: str, years: Iterable[int]) -> Column:
    """Check whether a date or timestamp is in one of `years`, using range filters to allow predicate pushdown."""
    return _in_periods(time_col, set(years), 12)


def in_months(time_col: str, months: Iterable[date]) -> Column:
    """Check whether a date or timestamp is in one of `months`, using range filters to allow predicate pushdown."""
    return _in_periods(
        time_col, {12 * month.year + month.month - 1 for month in months}, 1
    )


def _in_periods(time_col: str, periods: set[int], months_per_period: int) -> Column:
    """Build a range predicate for `periods`, which are `months_per_period` long and indexed from year 0."""

    def start_sql(period: int) -> str:
        year, month = divmod(period * months_per_period, 12)
        return f"make_timestamp_ntz({year}, {month + 1}, 1, 0, 0, 0)"

    starts = sorted(period for period in periods if period - 1 not in periods)
    ends = sorted(period + 1 for period in periods if period + 1 not in periods)
    ranges = [
        f"({time_col} >= {start_sql(start)} AND {time_col} < {start_sql(end)})"
        for start, end in zip(starts, ends)
    ]
    return expr(" OR ".join(ranges) or "false")


def hours_in_year(year: str) -> Column:
    """Return the number of hours in the year: 8784 in leap years, otherwise 8760."""
    return expr(f"24 * dayofyear(make_date({year}, 12, 31))")


def add_hours(start: str, hours: str) -> Column:
    """Add `hours` to a timestamp in wall-clock time. A date is treated as midnight."""
    return expr(f"CAST({start} AS timestamp_ntz) + make_dt_interval(0, {hours})")


def months_through(first: str, last: str) -> Column:
    """Return an array of month starts from `first` to `last` inclusive. Both bounds must be month starts."""
    month_diff = f"12 * (year({last}) - year({first})) + month({last}) - month({first})"
    return expr(
        f"transform(sequence(0, {month_diff}), step -> add_months({first}, step))"
    )


def days_through(first: str, last: str) -> Column:
    """Return an array of dates from `first` to `last` inclusive."""
    return expr(
        f"transform(sequence(0, datediff({last}, {first})), step -> date_add({first}, step))"
    )


def cyclic_features(time_col: str) -> dict[str, Column]:
    """Return sine and cosine encodings of hour of day, day of week and day of year, keyed by column name.

    Cyclical encoding lets a model treat 23:00 as adjacent to 00:00, and December as adjacent to January.
    """
    cycle_fractions = {
        "hour": f"hour({time_col}) / 24",
        "dow": f"weekday({time_col}) / 7",
        "doy": f"dayofyear({time_col}) / dayofyear(make_date(year({time_col}), 12, 31))",
    }
    return {
        f"{cycle}_{trig_func}": expr(f"{trig_func}(2 * pi() * {fraction})")
        for cycle, fraction in cycle_fractions.items()
        for trig_func in ("sin", "cos")
    }
