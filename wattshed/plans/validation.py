"""Validate reconstructed annual energy against the energy balance and write the supporting reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from wattshed.domain import (
    COMMUNE,
    LOAD_PARAMETERS,
    REGION,
    SHARE_INPUTS,
    TARGET_YEARS,
    ZONE_KEYS,
    sector_columns,
)
from wattshed.functions.calendar import hours_in_year
from wattshed.functions.numbers import convert_energy
from wattshed.operators import evaluation, features, sectors
from wattshed.operators.disaggregation import split_by_removal
from wattshed.operators.lags import with_row_lags
from wattshed.operators.quality import require_empty
from wattshed.plans.balance import (
    extended_balance,
    forecast_balance_from_prior_years,
    load_observed_balance,
)
from wattshed.plans.parameters import with_balance_parameters
from wattshed.plans.reconstruction import (
    ENERGY_COLUMNS,
    compute_region_annual_energy,
    predict_with_pretrained_model,
    supplied_model,
)
from wattshed.plans.run import Corrections, Run
from wattshed.plans.territory import select_as_zones, load_region_codes
from wattshed.plans.weather import compute_training_temperatures
from wattshed.session import checkpoint
from wattshed.sources.manifest import Dataset, build_file_manifest
from wattshed.sources.readers import locate_source

MANIFEST_SOURCES = (
    "commune_demand",
    "weather_grid",
    "energy_balance",
    "region_layer",
    "shape_model",
)
_VALIDATED_SOURCES = (
    "weather_grid",
    "region_layer",
    "urban_layer",
    "energy_balance",
    "public_holidays",
    "shape_model",
)
_REGION_YEAR_KEYS = ["region", "year"]


def _get_source_datasets(run: Run, names: Sequence[str]) -> list[Dataset]:
    paths = {name: locate_source(run.spark, run.data_dir, name)[0] for name in names}
    return [
        Dataset(name, "model" if name == "shape_model" else "input", path)
        for name, path in paths.items()
    ]


def _compute_percentage_errors(
    run: Run, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the percentage errors per region and their means across regions."""
    annual_energy = compute_region_annual_energy(run, years)
    expected = load_region_codes(run).join(
        extended_balance(run, tuple(years)), "region_code"
    )
    errors = checkpoint(evaluation.percentage_errors(annual_energy, expected))
    return errors, evaluation.strict_mean_errors(errors, expected)


def balance_ape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
) -> DataFrame:
    """Write a CSV report of the absolute percentage error (APE) against the balance, per region, year and sector."""
    run = Run(spark, data_dir, output_dir)
    errors, _ = _compute_percentage_errors(run, years)
    run.report("balance_ape", errors)
    return errors


def balance_mape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
) -> DataFrame:
    """Write a CSV report of the mean APE (MAPE) per year and sector, which is null if any region's APE is missing."""
    run = Run(spark, data_dir, output_dir)
    mean_errors = checkpoint(_compute_percentage_errors(run, years)[1])
    run.report("balance_mape", mean_errors)
    return mean_errors


def validate_against_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    limit_pct: float = evaluation.MAPE_LIMIT_PCT,
) -> DataFrame:
    """Check whether a majority of sectors are within `limit_pct` of the balance in the first of `years`.

    Fails on duplicate keys or non-finite energy values. Writes CSV reports of APE, MAPE, pass/fail results per
    sector, a summary and non-positive balance values, plus a JSON manifest of all inputs and those reports.
    """
    run = Run(spark, data_dir, output_dir)
    errors, mean_errors = _compute_percentage_errors(run, years)
    duplicates = errors.groupBy("region", "year", "sector").count().filter("count > 1")
    non_finite = errors.filter(
        "NOT abs(model_gwh) + abs(reference_gwh) < double('inf')"
    )
    mean_errors, *_ = run.together(
        lambda: checkpoint(mean_errors),
        lambda: require_empty(duplicates, "A region, year and sector comes once"),
        lambda: require_empty(non_finite, "Yearly energy is finite"),
    )
    sector_results = evaluation.sector_verdicts(mean_errors, years[0], limit_pct)
    reports = {
        "balance_ape": errors,
        "balance_mape": mean_errors,
        "sector_verdicts": sector_results.select(
            "sector", "regions", "mape_pct", "passes"
        ),
        "validation_summary": sector_results.select(
            "sectors_passing", "passing_pct", "majority"
        ).distinct(),
        "balance_not_positive": errors.filter("reference_gwh <= 0"),
    }
    outputs = run.for_each(
        lambda name: Dataset(name, "output", run.report(name, reports[name]).folder()),
        reports,
    )
    manifest = build_file_manifest(
        spark, [*_get_source_datasets(run, _VALIDATED_SOURCES), *outputs]
    )
    run.report("validation_manifest", manifest, "json")
    return sector_results


def holdout_balance_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the projections by reconstructing each published year using only earlier years.

    Compares each region's mean hourly demand, by sector and in total, with the held-out balance. Means are used
    because the weather data may not cover the full year. Saves the hourly predictions and writes the comparison as CSV.
    """
    run = Run(spark, data_dir, output_dir)
    forecast, lags, model = run.together(
        lambda: run.stage(
            with_balance_parameters(forecast_balance_from_prior_years(run)).join(
                load_region_codes(run), "region_code"
            )
        ),
        lambda: with_row_lags(
            compute_training_temperatures(run, (REGION,)), ZONE_KEYS
        ).dropna(),
        lambda: supplied_model(run),
    )
    monthly_params = select_as_zones(
        features.explode_months(forecast),
        REGION,
        "month",
        "region_code",
        *SHARE_INPUTS,
        *LOAD_PARAMETERS
    )
    inputs = features.with_model_inputs(
        lags, monthly_params, run.source("public_holidays")
    ).filter("mu IS NOT NULL")
    predictions = split_by_removal(inputs, model).selectExpr(
        "zone AS region", "ts", *ENERGY_COLUMNS, "year(ts) AS year"
    )
    stored = run.save("holdout_region_hourly", predictions, ["year"])

    annual_totals = sectors.sum_sectors(
        stored, _REGION_YEAR_KEYS, "mwh", expr("count(*) AS hours")
    ).join(
        forecast.select(*_REGION_YEAR_KEYS, "total_gwh", *sector_columns("gwh")),
        _REGION_YEAR_KEYS,
    )
    modelled = evaluation.unpivot_sector_measures(
        annual_totals,
        [*_REGION_YEAR_KEYS, "hours"],
        model_mwh="mwh",
        forecast_gwh="gwh",
    )
    observed_balance = load_region_codes(run).join(
        load_observed_balance(run), "region_code"
    )
    holdout = evaluation.unpivot_sector_measures(
        observed_balance, _REGION_YEAR_KEYS, reference_gwh="gwh"
    )
    comparison = checkpoint(
        modelled.join(holdout, [*_REGION_YEAR_KEYS, "sector"])
        .withColumn("model_mean_mwh", expr("model_mwh / hours"))
        .withColumn(
            "balance_mean_mwh",
            convert_energy("reference_gwh", "GWh", "MWh") / hours_in_year("year"),
        )
        .withColumn(
            "ape_pct",
            evaluation.absolute_percentage_error("model_mean_mwh", "balance_mean_mwh"),
        )
        .drop("model_mwh")
    )
    run.report("holdout_balance_validation", comparison)
    return comparison


def reconcile_reconstructions(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = TARGET_YEARS,
    corrections: Corrections = None,
) -> DataFrame:
    """Reconcile the billing-based commune reconstruction with the balance-based region reconstruction.

    Commune demand is summed per region and hour. Annual totals are compared with the balance, and `bias` and `mae`
    (in MWh) are computed over the hours present in both series. Totals are not scaled up for missing hours or communes.
    """
    run = Run(spark, data_dir, corrections=corrections)
    hourly_keys = [*_REGION_YEAR_KEYS, "ts"]
    sector_keys = [*_REGION_YEAR_KEYS, "sector"]

    def aggregate_communes() -> DataFrame:
        """Sum by region-hour and by commune-year in one pass, to avoid materialising hourly rows per commune."""
        predictions = predict_with_pretrained_model(
            run, COMMUNE, years, ["region"]
        ).withColumn("year", year("ts"))
        grouping_sets = expr(
            "stack(2, ts, string(NULL), CAST(NULL AS timestamp_ntz), commune) AS (ts, commune)"
        )
        totals = sectors.sum_sectors(
            predictions.select(*_REGION_YEAR_KEYS, *ENERGY_COLUMNS, grouping_sets),
            [*hourly_keys, "commune"],
            "mwh",
        )
        # Null totals do not affect the sums. Filtering them before aggregating would run model inference twice.
        return run.stage(totals.filter("total_mwh IS NOT NULL"))

    commune_totals, region_predictions = run.together(
        aggregate_communes,
        lambda: run.stage(predict_with_pretrained_model(run, REGION, years)),
    )
    commune_counts = commune_totals.groupBy(*_REGION_YEAR_KEYS).agg(
        expr("count(commune) AS communes")
    )
    commune_hourly = evaluation.unpivot_sector_measures(
        commune_totals.filter("ts IS NOT NULL"), hourly_keys, commune_mwh="mwh"
    )
    region_hourly = evaluation.unpivot_sector_measures(
        region_predictions, ["region", "ts"], region_mwh="mwh"
    )
    annual_metrics = (
        commune_hourly.join(region_hourly, ["region", "ts", "sector"], "left")
        .groupBy(*sector_keys)
        .agg(
            convert_energy("sum(commune_mwh)", "MWh", "GWh").alias("commune_gwh"),
            expr("count(region_mwh) AS common_hours"),
            expr("avg(commune_mwh - region_mwh) AS bias"),
            expr("avg(abs(commune_mwh - region_mwh)) AS mae"),
        )
    )
    balance = load_region_codes(run).join(
        extended_balance(run, tuple(years)), "region_code"
    )
    return (
        annual_metrics.join(commune_counts, _REGION_YEAR_KEYS)
        .join(
            evaluation.unpivot_sector_measures(
                balance, _REGION_YEAR_KEYS, reference_gwh="gwh"
            ),
            sector_keys,
            "left",
        )
        .withColumn(
            "ape_pct",
            evaluation.absolute_percentage_error("commune_gwh", "reference_gwh"),
        )
        .select(
            *sector_keys,
            "communes",
            "commune_gwh",
            "reference_gwh",
            "ape_pct",
            "common_hours",
            "bias",
            "mae"
        )
    )


def dataset_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = MANIFEST_SOURCES,
) -> DataFrame:
    """Write a JSON manifest with the size and SHA-256 of each data file in `sources`, to trace a run's inputs."""
    run = Run(spark, data_dir, output_dir)
    manifest = checkpoint(
        build_file_manifest(spark, _get_source_datasets(run, sources))
    )
    run.report("dataset_manifest", manifest, "json")
    return manifest.drop("path")
