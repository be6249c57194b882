"""Annual load mean and standard deviation per zone, computed from meter data or derived from energy totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wattshed.domain import COMMUNE, LOAD_PARAMETERS, REGION, SECTORS, TARGET_YEARS
from wattshed.functions.numbers import convert_energy
from wattshed.operators import moments, sectors
from wattshed.operators.joins import union_by_name
from wattshed.operators.moments import PowerLaw
from wattshed.plans.balance import balance_shares, extended_balance
from wattshed.plans.billing import sector_ledger
from wattshed.plans.demand import commune_load, aggregate_region_load
from wattshed.plans.ledger import build_projected_ledger
from wattshed.plans.run import Corrections, Run
from wattshed.plans.territory import commune_regions, load_region_codes
from wattshed.session import checkpoint


def _aggregate_commune_years(monthly_energy: DataFrame) -> DataFrame:
    return sectors.sum_sectors(
        monthly_energy, ["commune", expr("year(month) AS year")], "mwh"
    )


def compute_metered_region_parameters(run: Run, hourly_load: DataFrame) -> DataFrame:
    """Compute each region's parameters from `hourly_load`, for the years in which it has balance shares."""
    region_moments = moments.yearly_moments(hourly_load, ["region"]).join(
        load_region_codes(run), "region"
    )
    parameters = moments.with_proportional_moments(
        region_moments.join(balance_shares(run), ["region_code", "year"])
    )
    return parameters.select("region", "year", "region_code", *LOAD_PARAMETERS)


def compute_metered_commune_parameters(run: Run, hourly_load: DataFrame) -> DataFrame:
    """Compute each commune's parameters from `hourly_load`, including communes without ledger shares."""
    commune_moments, ledger = run.together(
        lambda: checkpoint(
            moments.with_usable_sigma(moments.yearly_moments(hourly_load, ["commune"]))
        ),
        lambda: sector_ledger(run),
    )
    shares = sectors.with_sector_shares(_aggregate_commune_years(ledger), "mwh")
    parameters = moments.with_proportional_moments(
        commune_moments.join(shares, ["commune", "year"], "left")
    )
    return parameters.select("commune", "year", "hours", *LOAD_PARAMETERS)


def with_balance_parameters(
    balance: DataFrame, law: PowerLaw = PowerLaw()
) -> DataFrame:
    """Add load parameter columns to a DataFrame with `year` and per-sector GWh columns."""
    balance_mwh = balance.withColumns(
        {f"mwh_{s}": convert_energy(f"gwh_{s}", "GWh", "MWh") for s in SECTORS}
    )
    return moments.with_power_law_moments(sectors.with_total(balance_mwh, "mwh"), law)


def derive_region_parameters(
    run: Run, years: Sequence[int], law: PowerLaw = PowerLaw()
) -> DataFrame:
    """Derive shares and load parameters per `region_code` and year from the observed or projected balance."""
    return with_balance_parameters(
        extended_balance(run, tuple(years)).filter(col("year").isin(*years)), law
    )


def derive_commune_parameters(
    monthly_energy: DataFrame, law: PowerLaw = PowerLaw()
) -> DataFrame:
    """Derive load parameters per commune and year from monthly sector energy."""
    return moments.with_power_law_moments(
        _aggregate_commune_years(monthly_energy), law
    ).select("commune", "year", *LOAD_PARAMETERS)


def region_scaling_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each region's annual load parameters, overall and excluding each sector, and write them as CSV."""
    run = Run(spark, data_dir, output_dir)
    hourly_load, communes, _ = run.for_each(
        lambda step_fn: step_fn(run), [commune_load, commune_regions, balance_shares]
    )
    parameters = checkpoint(
        compute_metered_region_parameters(
            run, aggregate_region_load(hourly_load, communes)
        )
    )
    run.report("region_scaling_parameters", parameters)
    return parameters


def commune_scaling_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each commune's annual load parameters, overall and excluding each sector, and write them as CSV."""
    run = Run(spark, data_dir, output_dir)
    parameters = checkpoint(compute_metered_commune_parameters(run, commune_load(run)))
    run.report("commune_scaling_parameters", parameters)
    return parameters


def power_law_parameters(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = TARGET_YEARS,
    law: PowerLaw = PowerLaw(),
    corrections: Corrections = None,
) -> DataFrame:
    """Derive load parameters for every region code and commune in `years` using only annual energy totals."""
    run = Run(spark, data_dir, corrections=corrections)
    region_parameters, commune_parameters = run.together(
        lambda: derive_region_parameters(run, years, law),
        lambda: derive_commune_parameters(build_projected_ledger(run, years), law),
    )
    return union_by_name(
        [
            region_parameters.selectExpr(
                f"'{REGION}' AS level", "region_code AS zone", "year", *LOAD_PARAMETERS
            ),
            commune_parameters.selectExpr(
                f"'{COMMUNE}' AS level", "commune AS zone", "year", *LOAD_PARAMETERS
            ),
        ]
    )
