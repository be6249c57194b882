"""Backtests of the supplied neural network on a metered year: error metrics and three sector disaggregation methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_divide

from wattshed.domain import (
    BOTH_LEVELS,
    COMMUNE,
    REGION,
    TEST_YEAR,
    NATIONAL_ZONE,
    ZONE_KEYS,
    sector_columns,
)
from wattshed.functions.geometry import point_count
from wattshed.functions.numbers import convert_energy, percent_of
from wattshed.models.scoring import ShapeModel
from wattshed.operators import disaggregation, evaluation
from wattshed.operators.sectors import annual_gwh
from wattshed.plans.balance import load_observed_balance
from wattshed.plans.features import metered_hours
from wattshed.plans.reconstruction import supplied_model
from wattshed.plans.run import Run
from wattshed.plans.territory import commune_regions, keyed_layer, load_region_codes
from wattshed.session import checkpoint


def _prepare_backtest_inputs(
    run: Run, levels: tuple[str, ...], year: int
) -> tuple[DataFrame, ShapeModel]:
    hourly_features, model = run.together(
        lambda: metered_hours(run, levels, range(year, year + 1)),
        lambda: supplied_model(run),
    )
    return hourly_features.withColumnRenamed("demand_mwh", "actual_mwh"), model


def _compute_zone_errors(run: Run, levels: tuple[str, ...], year: int) -> DataFrame:
    predictions = disaggregation.with_predicted_demand(
        *_prepare_backtest_inputs(run, levels, year)
    )
    errors = evaluation.error_metrics(predictions, ZONE_KEYS, expr("max(mu) AS mu"))
    return errors.withColumn("nrmse", try_divide("rmse", "mu")).drop("mu")


def _predict_commune_demand(run: Run, year: int) -> DataFrame:
    predictions = disaggregation.with_predicted_demand(
        *_prepare_backtest_inputs(run, (COMMUNE,), year)
    )
    commune_demand = predictions.selectExpr(
        "zone AS commune", "ts", "actual_mwh", "predicted_mwh"
    )
    return commune_demand.join(commune_regions(run), "commune")


def backtest_sector_demand(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Return metered and predicted demand for every zone and hour of `year`, with the prediction split by sector."""
    hourly_features, model = _prepare_backtest_inputs(
        Run(spark, data_dir), BOTH_LEVELS, year
    )
    sector_demand = disaggregation.split_by_removal(
        hourly_features, model, floor="sectors"
    )
    return sector_demand.selectExpr(
        *ZONE_KEYS,
        "ts",
        "actual_mwh",
        "total_mwh AS predicted_mwh",
        *sector_columns("mwh"),
    )


def backtest_zone_errors(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Compute hourly error metrics for each region and commune, including RMSE normalized by mean load."""
    return _compute_zone_errors(Run(spark, data_dir), BOTH_LEVELS, year)


def best_worst_communes(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR, k: int = 5
) -> DataFrame:
    """List the `k` communes with the smallest and the `k` with the largest mean absolute error."""
    ranked = evaluation.top_and_bottom_k(
        _compute_zone_errors(Run(spark, data_dir), (COMMUNE,), year), "mae", "zone", k
    )
    return ranked.selectExpr("side", "place", "zone AS commune", "mae", "rmse")


def backtest_errors_by_level(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Roll up hourly commune predictions to regional and national level, to show how much error cancels out."""
    return evaluation.errors_by_level(
        _predict_commune_demand(Run(spark, data_dir), year)
    )


def commune_error_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Write a map layer of hourly error metrics per commune and read it back. Unscored communes get null metrics."""
    run = Run(spark, data_dir, output_dir)
    errors = evaluation.errors_by_level(_predict_commune_demand(run, year)).filter(
        f"level = '{COMMUNE}'"
    )
    metric_cols = [column for column in errors.columns if column not in ZONE_KEYS]
    layer = keyed_layer(run, "commune_layer").join(
        errors.withColumnRenamed("zone", "commune"), "commune", "left"
    )
    columns = [
        "commune",
        "cod_comuna",
        "region",
        *metric_cols,
        point_count("geometry").alias("points"),
        "geometry",
    ]
    return run.save("commune_error_layer", layer.select(*columns)).drop("geometry")


def backtest_sector_series(
    spark: SparkSession,
    data_dir: str,
    year: int = TEST_YEAR,
    floor: disaggregation.Floor = "sectors",
) -> DataFrame:
    """Roll up commune backtest results, including sector demand, to hourly regional and national series."""
    run = Run(spark, data_dir)
    sector_demand = disaggregation.split_by_removal(
        *_prepare_backtest_inputs(run, (COMMUNE,), year), floor
    )
    commune_demand = sector_demand.selectExpr(
        "zone AS commune",
        "ts",
        "actual_mwh",
        "total_mwh AS predicted_mwh",
        *sector_columns("mwh"),
    )
    with_regions = commune_demand.join(commune_regions(run), "commune")
    return evaluation.rollup_to_levels(with_regions, commune_demand.columns[2:]).filter(
        f"level != '{COMMUNE}'"
    )


def backtest_sector_ape(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Compare each region's backtested energy by sector with the energy balance.

    Total demand is calibrated to the meter readings rather than the balance, so this is a more independent
    test of the sector split than `balance_ape`. Only scored hours are included; `hours` gives their count.
    """
    run = Run(spark, data_dir)
    sector_demand = disaggregation.split_by_removal(
        *_prepare_backtest_inputs(run, (REGION,), year), "sectors"
    )
    annual_totals = checkpoint(
        annual_gwh(sector_demand.withColumnRenamed("zone", "region"), ["region"])
    )
    expected = (
        load_region_codes(run)
        .join(load_observed_balance(run), "region_code")
        .withColumn("projected", lit(False))
    )
    errors = evaluation.percentage_errors(annual_totals, expected).drop(
        "reference_kind"
    )
    return errors.join(
        annual_totals.select("region", "year", "hours"), ["region", "year"]
    )


def three_way_validation(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Reconcile metered and predicted energy with the balance, to separate model error from source discrepancies."""
    run = Run(spark, data_dir)
    region_demand = _predict_commune_demand(run, year).groupBy("region", "region_code")
    region_demand = region_demand.agg(
        expr("sum(actual_mwh) AS actual_mwh"),
        expr("sum(predicted_mwh) AS predicted_mwh"),
    )
    with_balance = region_demand.join(
        load_observed_balance(run).filter(f"year = {year}"), "region_code", "left"
    )
    totals = with_balance.rollup("region").agg(
        convert_energy("sum(total_gwh)", "GWh", "TWh").alias("balance_twh"),
        convert_energy("sum(actual_mwh)", "MWh", "TWh").alias("metered_twh"),
        convert_energy("sum(predicted_mwh)", "MWh", "TWh").alias("predicted_twh"),
    )
    return totals.fillna({"region": NATIONAL_ZONE}).withColumns(
        {
            "metered_error_pct": percent_of(
                "abs(metered_twh - balance_twh)", "balance_twh"
            ),
            "model_error_pct": percent_of(
                "abs(predicted_twh - balance_twh)", "balance_twh"
            ),
        }
    )


def allocate_pure_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Allocate predicted commune demand using single-sector scenarios and save it. Sectors sum to the total."""
    run = Run(spark, data_dir, output_dir)
    sector_demand = disaggregation.split_by_pure_scenarios(
        *_prepare_backtest_inputs(run, (COMMUNE,), year)
    )
    columns = [
        "zone AS commune",
        "ts",
        "actual_mwh",
        "predicted_mwh",
        *sector_columns("mwh"),
    ]
    return run.save("pure_scenario_allocation", sector_demand.selectExpr(*columns))


def scenario_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = TEST_YEAR,
    share: float = 1.0,
) -> DataFrame:
    """Save the change in predicted commune demand when each sector's share is set to `share` in turn."""
    run = Run(spark, data_dir, output_dir)
    deltas = disaggregation.share_sensitivity(
        *_prepare_backtest_inputs(run, (COMMUNE,), year), share
    )
    return run.save(
        "scenario_delta",
        deltas.selectExpr(
            "zone AS commune", "ts", "predicted_mwh", *sector_columns("delta")
        ),
    )
