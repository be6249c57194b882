"""Reconstruction of hourly demand by sector for unmetered years, and the annual map layers derived from it."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit, year

from wattshed.domain import (
    BOTH_LEVELS,
    COMMUNE,
    LOAD_PARAMETERS,
    REGION,
    SHARE_INPUTS,
    TARGET_YEARS,
    ZONE_KEYS,
    sector_columns,
)
from wattshed.functions.calendar import cyclic_features
from wattshed.functions.geometry import point_count
from wattshed.functions.numbers import convert_energy, percent_of
from wattshed.models.network import TrainingConfig
from wattshed.models.scoring import ShapeModel
from wattshed.operators import features
from wattshed.operators.calendar import with_day_flags
from wattshed.operators.curves import pack_daily_arrays
from wattshed.operators.disaggregation import split_by_removal
from wattshed.operators.joins import union_by_name
from wattshed.operators.sectors import annual_gwh
from wattshed.operators.weather import CELL_KEY, join_cell_hours_by_month
from wattshed.plans.features import GLOBAL_SPLITS
from wattshed.plans.ledger import count_billing_coverage, build_projected_ledger
from wattshed.plans.parameters import (
    derive_commune_parameters,
    derive_region_parameters,
)
from wattshed.plans.run import Corrections, Run, step
from wattshed.plans.territory import (
    select_as_zones,
    commune_regions,
    keyed_layer,
    load_region_codes,
)
from wattshed.plans.training import GLOBAL_TRAINING, global_network, training_run
from wattshed.plans.weather import centroid_lags, reconstruction_lags
from wattshed.sources.database import CatalogDatabase, JdbcDatabase, publish_tables
from wattshed.sources.exports import export_parquet, require_new_folder
from wattshed.sources.models import load_model

ENERGY_COLUMNS = ("total_mwh", *sector_columns("mwh"))


@step
def supplied_model(run: Run) -> ShapeModel:
    """Load the pretrained network, scaler and feature order from the `shape_model` source."""
    return load_model(run.source("shape_model"))


def _stage_zone_months(run: Run, monthly_inputs: DataFrame, level: str) -> DataFrame:
    return run.stage(
        select_as_zones(
            monthly_inputs,
            level,
            "month",
            "region_code",
            *SHARE_INPUTS,
            *LOAD_PARAMETERS,
        )
    )


def build_region_monthly_inputs(run: Run, balance: DataFrame) -> DataFrame:
    """Expand annual shares and load parameters per region code to one row per region and month."""
    return _stage_zone_months(
        run,
        features.explode_months(balance.join(load_region_codes(run), "region_code")),
        REGION,
    )


def build_commune_monthly_inputs(run: Run, ledger: DataFrame) -> DataFrame:
    """Build each commune's region code, shares and load parameters per month from its monthly energy and shares."""
    monthly_inputs = ledger.withColumn("year", year("month")).join(
        derive_commune_parameters(ledger), ["commune", "year"]
    )
    return _stage_zone_months(
        run, monthly_inputs.join(commune_regions(run), "commune"), COMMUNE
    )


@step
def projected_zone_months(run: Run, level: str, years: tuple[int, ...]) -> DataFrame:
    """Return the region code, shares and derived load parameters for each zone at `level` and month in `years`."""
    if level == REGION:
        return build_region_monthly_inputs(run, derive_region_parameters(run, years))
    return build_commune_monthly_inputs(run, build_projected_ledger(run, years))


def _build_model_inputs(
    run: Run,
    level: str,
    years: Sequence[int],
    wrap_lags: bool = True,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build the hourly model features for each zone. Communes also get the `attributes` columns of `commune_regions`.

    Commune hours are packed with `pack_daily_arrays` and stay packed until after scoring.
    """
    build_lags = (
        partial(reconstruction_lags, run, REGION)
        if level == REGION
        else partial(centroid_lags, run)
    )
    lags, zone_months, holidays = run.together(
        lambda: build_lags(years, wrap_lags),
        lambda: projected_zone_months(run, level, tuple(years)),
        lambda: run.source("public_holidays"),
    )
    if level == REGION:
        return features.with_model_inputs(lags, zone_months, holidays)
    # Join the monthly commune features before the hourly data, so hourly data is only shuffled at grid-cell level.
    cell_lags, commune_cells = lags
    if attributes:
        commune_cells = commune_cells.join(
            select_as_zones(commune_regions(run), level, *attributes),
            list(ZONE_KEYS),
            "left",
        )
    commune_months = features.explode_months(
        commune_cells.withColumn("year", explode(lit(sorted(set(years)))))
    )
    monthly_features = features.with_zone_months(
        commune_months.withColumnRenamed("month", "ts"), zone_months
    ).drop("ts")
    cell_days = pack_daily_arrays(
        cell_lags.withColumns(cyclic_features("ts")), CELL_KEY
    )
    return with_day_flags(
        join_cell_hours_by_month(cell_days, monthly_features), broadcast(holidays)
    )


def _predict_hourly_demand(
    inputs: DataFrame,
    model: ShapeModel,
    level: str,
    *keep: str,
    gaps: Observation | None = None,
) -> DataFrame:
    predictions = split_by_removal(inputs, model)
    if gaps is not None:
        predictions = features.observe_missing_inputs(
            predictions, gaps, ["temperatures", "shares"]
        )
    return predictions.selectExpr(f"zone AS {level}", "ts", *keep, *ENERGY_COLUMNS)


def predict_with_pretrained_model(
    run: Run, level: str, years: Sequence[int], attributes: Sequence[str] = ()
) -> DataFrame:
    """Predict hourly demand for the zones at `level` with the pretrained model, without saving the predictions.

    Commune rows include the `attributes` columns of `commune_regions`.
    """
    inputs, model = run.together(
        lambda: _build_model_inputs(run, level, years, attributes=attributes),
        lambda: supplied_model(run),
    )
    return _predict_hourly_demand(inputs, model, level, *attributes)


def _write_hourly_demand(
    run: Run, level: str, years: Sequence[int], wrap_lags: bool = True
) -> DataFrame:
    """Write hourly demand partitioned by year, and record the number of hours with missing inputs."""
    attributes = ["region"] if level == COMMUNE else []
    inputs, model = run.together(
        lambda: _build_model_inputs(run, level, years, wrap_lags, attributes),
        lambda: supplied_model(run),
    )
    missing_inputs = Observation()
    predictions = _predict_hourly_demand(
        inputs, model, level, *attributes, gaps=missing_inputs
    ).withColumn("year", year("ts"))
    # The partitioned write requires a sort anyway, and clustering rows by zone greatly improves compression.
    saved_demand = run.save(
        f"{level}_hourly",
        predictions.sortWithinPartitions("year", level, "ts"),
        ["year"],
    ).drop("year")
    run.note(f"{level}_hours_without_input", missing_inputs.get)
    return saved_demand


def compute_region_annual_energy(run: Run, years: Sequence[int]) -> DataFrame:
    """Compute reconstructed GWh per region and year without saving the hourly series."""
    return annual_gwh(predict_with_pretrained_model(run, REGION, years), [REGION])


def _write_annual_layer(run: Run, level: str, hours: DataFrame) -> DataFrame:
    """Write annual energy with each zone's geometry, which is joined only after aggregation."""
    if level == REGION:
        geometries = run.source("region_layer")
        attributes = ["cod_region"]
    else:
        geometries = keyed_layer(run, "commune_layer")
        attributes = ["cod_comuna", "region"]
    layer = (
        annual_gwh(hours, [level])
        .join(geometries, level)
        .withColumn("points", point_count("geometry"))
    )
    columns = [
        level,
        "year",
        *attributes,
        "hours",
        "total_gwh",
        *sector_columns("gwh"),
        "points",
        "geometry",
    ]
    return run.save(f"{level}_annual", layer.select(*columns))


def reconstruct_region_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    wrap_lags: bool = True,
    export_dir: str | None = None,
) -> DataFrame:
    """Reconstruct and write each region's hourly demand, in total and by sector.

    The annual balance sets the magnitude, and the model predicts the load shape from weather and calendar features.
    Hours with missing temperatures or shares are set to null, never zero, and are counted.
    Lags for the first hours wrap around to the end of the series unless `wrap_lags` is False.
    If `export_dir` is set, the result is also exported to that new directory as plain Parquet for external tools.
    """
    require_new_folder(spark, export_dir)
    saved_demand = _write_hourly_demand(
        Run(spark, data_dir, output_dir), REGION, years, wrap_lags
    )
    return export_parquet(saved_demand, export_dir) if export_dir else saved_demand


def reconstruct_commune_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    wrap_lags: bool = True,
    corrections: Corrections = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Reconstruct and write each commune's hourly demand, in total and by sector.

    The magnitude comes from billing data that is gap-filled, imputed, corrected and projected to `years`. Records
    the number of billed and imputed communes, and of hours set to null because of missing temperatures or shares.
    If `export_dir` is set, the result is also exported to that new directory as plain Parquet for external tools.
    """
    require_new_folder(spark, export_dir)
    run = Run(spark, data_dir, output_dir, corrections=corrections)
    saved_demand, _ = run.together(
        lambda: _write_hourly_demand(run, COMMUNE, years, wrap_lags),
        lambda: run.note("billed_and_imputed_communes", count_billing_coverage(run)),
    )
    return export_parquet(saved_demand, export_dir) if export_dir else saved_demand


def region_annual_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
) -> DataFrame:
    """Write the map layer of reconstructed GWh per region, year and sector, and return it without geometry."""
    run = Run(spark, data_dir, output_dir)
    return _write_annual_layer(
        run, REGION, predict_with_pretrained_model(run, REGION, years)
    ).drop("geometry")


def commune_annual_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    corrections: Corrections = None,
) -> DataFrame:
    """Write the map layer of reconstructed GWh per commune, year and sector, and return it without geometry."""
    run = Run(spark, data_dir, output_dir, corrections=corrections)
    return _write_annual_layer(
        run, COMMUNE, predict_with_pretrained_model(run, COMMUNE, years)
    ).drop("geometry")


def publish_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    jdbc_url: str | None = None,
    schema: str = "wattshed",
    properties: Mapping[str, str] | None = None,
    corrections: Corrections = None,
    in_place: bool = False,
) -> DataFrame:
    """Replace the four result tables in a database: the hourly series and annual layer for regions and communes.

    With `jdbc_url`, the tables are written to `schema` over JDBC using the credentials in `properties`. All four
    are loaded into staging tables and swapped in within a single transaction, preserving views and grants if
    `in_place` is set. Without a URL, they are published to `schema` in the session catalog, which references the
    saved hourly series without copying them. A failed load leaves the published tables unchanged. Returns the
    row count and GWh per table and year, as read back from the database.
    """
    run = Run(spark, data_dir, output_dir, corrections=corrections)
    if jdbc_url:
        database = JdbcDatabase(
            spark, jdbc_url, schema, properties or {}, in_place=in_place
        )
    else:
        hourly_tables = {
            name: run.table(name)
            for name in (f"{level}_hourly" for level in BOTH_LEVELS)
        }
        database = CatalogDatabase(
            spark, schema, f"{run.output_dir}/published", hourly_tables
        )

    def write_result_tables(level: str) -> dict[str, DataFrame]:
        hourly_demand = _write_hourly_demand(run, level, years)
        return {
            f"{level}_hourly": hourly_demand,
            f"{level}_annual": _write_annual_layer(run, level, hourly_demand),
        }

    def select_summary_columns(name: str, df: DataFrame) -> DataFrame:
        if "ts" in df.columns:
            df = df.withColumns(
                {
                    "year": year("ts"),
                    "total_gwh": convert_energy("total_mwh", "MWh", "GWh"),
                }
            )
        return df.selectExpr(f"'{name}' AS table_name", "year", "total_gwh")

    region_tables, commune_tables = run.for_each(write_result_tables, BOTH_LEVELS)
    published_tables = publish_tables(database, region_tables | commune_tables)
    grouped = union_by_name(
        [select_summary_columns(name, df) for name, df in published_tables.items()]
    ).groupBy("table_name", "year")
    return grouped.agg(
        expr("count(*) AS row_count"), expr("coalesce(sum(total_gwh), 0D) AS total_gwh")
    )


def retrain_and_reconstruct(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    config: TrainingConfig = GLOBAL_TRAINING,
) -> DataFrame:
    """Train a new model from the raw sources and use it to reconstruct regional demand.

    Writes the ledger, temperatures, training set, model, hourly series and annual layer. A rerun with
    the same `output_dir` skips stages already completed for the same input files and settings, and
    resumes training from the last epoch. Returns the percentage drift of each region's mean load
    from the balance.
    """
    run = training_run(spark, data_dir, output_dir, tuple(years), config)
    model, _ = global_network(run, config, GLOBAL_SPLITS)
    hourly_demand = run.save_or_resume(
        "region_hourly",
        lambda: _predict_hourly_demand(
            _build_model_inputs(run, REGION, years), model, REGION
        ),
    )
    layer = _write_annual_layer(run, REGION, hourly_demand).filter("hours > 0")
    balance = derive_region_parameters(run, years).join(
        load_region_codes(run), "region_code"
    )
    return (
        layer.withColumn(
            "model_mean_mwh", convert_energy("total_gwh / hours", "GWh", "MWh")
        )
        .join(
            balance.selectExpr("region", "year", "mu AS balance_mean_mwh"),
            ["region", "year"],
        )
        .withColumn(
            "drift_pct",
            percent_of("abs(model_mean_mwh - balance_mean_mwh)", "balance_mean_mwh"),
        )
        .select(
            "region", "year", "hours", "balance_mean_mwh", "model_mean_mwh", "drift_pct"
        )
    )
