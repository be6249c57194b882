"""Mean and standard deviation of hourly load, used to convert between standardised load shapes and MWh."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import SECTORS
from wattshed.functions.calendar import hours_in_year
from wattshed.functions.numbers import floor_zero

# Fallback standard deviation for constant series, to avoid division by zero.
MIN_SIGMA = 1e-6


@dataclass(frozen=True)
class PowerLaw:
    """Coefficients of `sigma = a * mu ** b`. The defaults are the method's published fit over metered communes."""

    a: float = math.exp(-1.1315)
    b: float = 0.8988


def yearly_moments(load: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count `hours`, mean `mu` and sample standard deviation `sigma` per series and `year`.

    A constant series (a stuck meter) gets a `sigma` of exactly 0, so later steps do not divide by floating-point noise.
    """
    is_constant = "count(*) > 1 AND min(demand_mwh) = max(demand_mwh)"
    return load.groupBy(*keys, expr("year(ts) AS year")).agg(
        expr("count(*) AS hours"),
        expr(f"IF({is_constant}, min(demand_mwh), avg(demand_mwh)) AS mu"),
        expr(f"IF({is_constant}, 0D, stddev_samp(demand_mwh)) AS sigma"),
    )


def with_usable_sigma(moments: DataFrame) -> DataFrame:
    """Replace a zero or null `sigma` with `MIN_SIGMA`."""
    return moments.withColumn("sigma", expr(f"IF(sigma > 0, sigma, {MIN_SIGMA}D)"))


def with_proportional_moments(moments: DataFrame) -> DataFrame:
    """Add `mu` and `sigma` excluding each sector, scaling both by (1 - share). A null share counts as 0."""
    return moments.withColumns(
        {
            f"{moment}_without_{sector}": expr(
                f"{moment} * (1 - coalesce(share_{sector}, 0D))"
            )
            for sector in SECTORS
            for moment in ("mu", "sigma")
        }
    )


def with_power_law_moments(
    energy: DataFrame, power_law: PowerLaw = PowerLaw()
) -> DataFrame:
    """Estimate all moments from `year` and its total and sector MWh, for years without meter data."""
    means = {"": expr("total_mwh / year_hours")}
    means |= {
        f"_without_{sector}": floor_zero(f"(total_mwh - mwh_{sector}) / year_hours")
        for sector in SECTORS
    }
    stddevs = {
        f"sigma{suffix}": expr(
            f"IF(mu{suffix} > 0, {power_law.a}D * pow(mu{suffix}, {power_law.b}D), 0D)"
        )
        for suffix in means
    }
    return (
        energy.withColumn("year_hours", hours_in_year("year"))
        .withColumns({f"mu{suffix}": mean for suffix, mean in means.items()})
        .withColumns(stddevs)
        .drop("year_hours")
    )


def fit_power_law(moments: DataFrame) -> DataFrame:
    """Return one row with the correlation between `mu` and `sigma` and their log-log least-squares fit."""

    def correlation_sql(x: str, y: str) -> str:
        return f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"

    log_moments = moments.filter("sigma IS NOT NULL").selectExpr(
        "mu",
        "sigma",
        "IF(sigma > 0, ln(mu), NULL) AS ln_mu",
        "IF(mu > 0, ln(sigma), NULL) AS ln_sigma",
    )
    return log_moments.selectExpr(
        "count(*) AS pairs",
        f"{correlation_sql('mu', 'sigma')} AS correlation",
        "count(ln_mu) AS fitted_pairs",
        "exp(regr_intercept(ln_sigma, ln_mu)) AS a",
        "regr_slope(ln_sigma, ln_mu) AS b",
        f"pow({correlation_sql('ln_mu', 'ln_sigma')}, 2) AS r2",
    )
