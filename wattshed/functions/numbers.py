"""Number parsing, safe division and unit conversions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, translate

from wattshed.functions.text import strip

ENERGY_UNITS = ("kWh", "MWh", "GWh", "TWh")
ZERO_CELSIUS_IN_KELVIN = 273.15

# Stricter than a cast, which also accepts `1d`, `NaN` and hexadecimal.
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_locale_number(
    text: Column | str, thousands: str = ".", decimal: str = ","
) -> Column:
    """Parse text such as `1.234,5` as a double. Returns null if it is not a finite number."""
    normalized = translate(strip(text), decimal + thousands, ".")
    number = regexp_extract(normalized, _DECIMAL_NUMBER_PATTERN, 0).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def share_of(part: str, total: str) -> Column:
    """Return `part / total` if `total` is positive, otherwise 0."""
    return expr(f"IF(({total}) > 0, ({part}) / ({total}), 0D)")


def percent_of(part: str, total: str) -> Column:
    """Return `100 * part / total`, or null if `total` is 0."""
    return expr(f"try_divide(100D * ({part}), {total})")


def floor_zero(value: str) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return expr(f"IF(({value}) < 0, 0D, {value})")


def row_total(values: Iterable[str]) -> Column:
    """Sum values across a row, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({value}, 0D)" for value in values))


def convert_energy(value: str, from_unit: str, to_unit: str) -> Column:
    """Convert between kWh, MWh, GWh and TWh."""
    exponent = ENERGY_UNITS.index(to_unit) - ENERGY_UNITS.index(from_unit)
    return expr(f"({value}) {'/' if exponent > 0 else '*'} {1000 ** abs(exponent)}D")


def to_celsius(kelvin: str, only_above: float | None = None) -> Column:
    """Convert kelvin to Celsius and NaN to null. Values at or below `only_above` are assumed to be Celsius already."""
    value = f"nanvl({kelvin}, NULL)"
    celsius = f"{value} - {ZERO_CELSIUS_IN_KELVIN}D"
    return expr(
        celsius
        if only_above is None
        else f"IF({value} > {only_above}, {celsius}, {value})"
    )
