"""Incremental reconstruction of hourly regional demand from streaming weather data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattshed.domain import LAG_DEPTH, REGION, TARGET_YEARS, TEMPERATURE_INPUTS
from wattshed.functions.calendar import in_years
from wattshed.operators.calendar import slice_series
from wattshed.operators.disaggregation import split_by_removal
from wattshed.operators.features import with_model_inputs
from wattshed.operators.lags import with_clock_lags
from wattshed.operators.shapes import LATTICE, intersecting_cells, with_lattice_position
from wattshed.operators.weather import celsius_grid
from wattshed.plans.reconstruction import (
    ENERGY_COLUMNS,
    projected_zone_months,
    supplied_model,
)
from wattshed.plans.run import Run
from wattshed.plans.territory import select_as_zones
from wattshed.session import checkpoint
from wattshed.sources.readers import stream_source
from wattshed.streaming.deliveries import FILES_PER_BATCH, process_available_batches

_LAG_LOOKBACK = timedelta(hours=LAG_DEPTH)


def _stage_urban_cells(run: Run) -> DataFrame:
    urban_cells = intersecting_cells(
        run.spread_source("urban_layer"), ["urbano_id", "region"]
    )
    return run.stage(urban_cells.select("region", *LATTICE).distinct())


def stream_region_reconstruction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = TARGET_YEARS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert hourly regional demand, in total and by sector, for each micro-batch of weather data.

    Lags are computed by timestamp from the stored temperatures, so they span micro-batches and
    restarts. An hour is written once it and the preceding seven hours all have a temperature.
    """
    run = Run(spark, data_dir, output_dir)
    urban_cells, zone_months, model, holidays = run.together(
        lambda: _stage_urban_cells(run),
        lambda: projected_zone_months(run, REGION, tuple(years)),
        lambda: supplied_model(run),
        lambda: run.source("public_holidays"),
    )
    temperature_table = run.table("delivered_region_temperature", key=["region", "ts"])
    demand_table = run.table("delivered_region_hourly", key=["region", "ts"])

    def reconstruct_demand(temperature_df: DataFrame) -> DataFrame:
        lagged_df = select_as_zones(
            with_clock_lags(temperature_df, ["region"]),
            REGION,
            "ts",
            *TEMPERATURE_INPUTS,
        )
        features_df = with_model_inputs(lagged_df, zone_months, holidays).filter(
            "mu IS NOT NULL"
        )
        return split_by_removal(features_df, model).selectExpr(
            "zone AS region", "ts", *ENERGY_COLUMNS
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        min_ts, max_ts = batch_df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is not None:
            temperature_table.upsert(batch_df)
            start = str(min_ts - _LAG_LOOKBACK)
            end = str(max_ts + _LAG_LOOKBACK)
            demand_table.upsert(
                reconstruct_demand(
                    slice_series(temperature_table.read(batch_df.schema), start, end)
                )
            )

    grid = celsius_grid(stream_source(spark, data_dir, "weather_grid", files_per_batch))
    filtered_grid = grid.filter(
        in_years("ts", years) | in_years(f"ts + INTERVAL {LAG_DEPTH} HOURS", years)
    ).dropna()
    by_region_hour = (
        with_lattice_position(filtered_grid)
        .join(urban_cells, list(LATTICE))
        .groupBy("region", "ts")
    )
    mean_temperatures = by_region_hour.agg(expr("avg(temp_c) AS temp_c"))
    process_available_batches(
        run, "region_reconstruction", mean_temperatures, upsert_batch
    )
    return (
        demand_table.read()
        if demand_table.exists()
        else reconstruct_demand(temperature_table.read(mean_temperatures.schema))
    )
