"""Shared domain constants: sectors, zone levels, model inputs and default years."""

from collections.abc import Iterable

# Residential, commercial, public, industrial and transport. Lowercase in column names, uppercase in values.
SECTORS = ("r", "c", "p", "i", "t")

# Maps sector labels in the energy balance source to sector codes.
BALANCE_SECTORS = {
    "Residencial": "R",
    "Comercial": "C",
    "Público": "P",
    "Industrial": "I",
    "Transporte": "T",
}

# Fallback category for energy outside the five sectors.
OTHER_SECTOR = "Other"

REGION = "region"
COMMUNE = "commune"
NATION = "nation"
BOTH_LEVELS = (REGION, COMMUNE)
NATIONAL_ZONE = "ALL"

# Zones need a composite key because a region and a commune can have the same name.
ZONE_KEYS = ("level", "zone")

LAG_DEPTH = 7
TEMPERATURE_INPUTS = tuple(f"temp_lag{lag}" for lag in range(LAG_DEPTH + 1))
CYCLIC_INPUTS = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "doy_sin", "doy_cos")
CALENDAR_INPUTS = (*CYCLIC_INPUTS, "is_working_day", "is_holiday", "is_weekend")
SHARE_INPUTS = ("zone_share", "share_i", "share_r", "share_c", "share_p", "share_t")

# Feature order for networks that cover both zone levels and a single level, respectively.
MODEL_INPUTS = (*CALENDAR_INPUTS, *SHARE_INPUTS, "is_commune", *TEMPERATURE_INPUTS)
SINGLE_LEVEL_INPUTS = (*CALENDAR_INPUTS, *SHARE_INPUTS, *TEMPERATURE_INPUTS)

# Years with both billing and meter data, the holdout year, and the years to reconstruct.
HISTORY_YEARS = (2018, 2019, 2020, 2021)
TEST_YEAR = 2021
TARGET_YEARS = (2024, 2025)


def sector_columns(prefix: str) -> list[str]:
    """Return the five per-sector column names for a measure, e.g. `mwh_r` to `mwh_t` for `mwh`."""
    return [f"{prefix}_{sector}" for sector in SECTORS]


def sql_list(items: Iterable[object]) -> str:
    """Format column names or numbers as a comma-separated list for use in a SQL expression."""
    return ", ".join(map(str, items))


# Mean and standard deviation of hourly load per zone and year, overall and with each sector excluded.
LOAD_PARAMETERS = (
    "mu",
    "sigma",
    *(f"{moment}_without_{sector}" for sector in SECTORS for moment in ("mu", "sigma")),
)
