"""Feature tables and training sets: model inputs for every metered hour, split by year and scaled."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import create_map, explode, expr, lit, when

from wattshed.domain import (
    BOTH_LEVELS,
    COMMUNE,
    CYCLIC_INPUTS,
    LOAD_PARAMETERS,
    MODEL_INPUTS,
    REGION,
    SHARE_INPUTS,
    SINGLE_LEVEL_INPUTS,
    TEMPERATURE_INPUTS,
    ZONE_KEYS,
)
from wattshed.functions.calendar import cyclic_features
from wattshed.operators import curves, features, scaling
from wattshed.operators.calendar import with_day_flags
from wattshed.operators.joins import union_by_name, estimate_task_count
from wattshed.operators.scaling import TEST, TRAIN, VAL, Extremes, Splits
from wattshed.plans.balance import balance_shares, with_region_shares
from wattshed.plans.demand import summed_readings
from wattshed.plans.ledger import compute_metered_shares
from wattshed.plans.parameters import (
    compute_metered_commune_parameters,
    compute_metered_region_parameters,
)
from wattshed.plans.run import Run, generate_label, step
from wattshed.plans.territory import select_as_zones, commune_regions, load_region_codes
from wattshed.plans.weather import training_curves, count_unmetered_hours
from wattshed.sources.scratch import stage_in_buckets

GLOBAL_SPLITS: Splits = {TRAIN: (2018, 2019), VAL: (2020, 2020), TEST: (2021, 2021)}
COMMUNE_SPLITS: Splits = {TRAIN: (2020, 2020), VAL: (2021, 2021), TEST: (2022, None)}
REGIONAL_CASES: Mapping[int, Splits] = {
    1: {TRAIN: (2018, 2020), VAL: (2021, 2021), TEST: (2022, 2023)},
    2: {TRAIN: (2020, 2020), VAL: (2021, 2021), TEST: (2022, 2022)},
    3: GLOBAL_SPLITS,
}
SHUFFLE_SEED = 42

_DEMAND_COLUMNS = ("demand_mwh", "mu", "sigma", "target")

# Memory footprint of a feature table row relative to an hourly series row.
_WIDE_ROW_FACTOR = 2


@step
def _build_demand_curves(run: Run, level: str, years: range | None) -> DataFrame:
    """Build `level, zone, day, curve` for the metered zones of one level, bucketed and sorted by zone."""
    commune_curves = summed_readings(run, years).filter("zone IS NOT NULL")
    if level == COMMUNE:
        return commune_curves
    region_curves = select_as_zones(
        commune_curves.join(commune_regions(run), expr("zone = commune")),
        REGION,
        "day",
        "curve",
    )
    return run.stage_by_zone(
        region_curves.groupBy(*ZONE_KEYS, "day").agg(curves.sum_curves())
    )


def _build_demand_values(run: Run, level: str, years: range | None) -> DataFrame:
    return curves.explode_curve_values(
        _build_demand_curves(run, level, years), "demand_mwh"
    ).withColumnRenamed("zone", level)


def build_zone_daily_features(
    run: Run,
    levels: tuple[str, ...],
    years: range | None = None,
    metered_only: bool = True,
) -> DataFrame:
    """Join temperatures and demand per zone and day. Both sides are bucketed by zone, so the join needs no shuffle.

    If `years` is given, only those years are read, plus the temperature lookback needed for the lag features.
    """

    def stage_temperatures() -> DataFrame:
        build = partial(training_curves, run, levels, years, metered_only)
        return run.stage_by_zone(
            run.save_or_resume("zone_temperatures", build) if run.label else build()
        )

    weather, *demand_curves = run.together(
        stage_temperatures,
        *(partial(_build_demand_curves, run, level, years) for level in levels),
    )
    return features.join_daily_weather_and_demand(weather, demand_curves)


def build_lagged_hourly_features(
    run: Run,
    levels: tuple[str, ...],
    years: range | None = None,
    metered_only: bool = True,
) -> DataFrame:
    """Explode the output of `build_zone_daily_features` into hourly rows with lag features and demand."""
    return features.lagged_hours(
        build_zone_daily_features(run, levels, years, metered_only)
    )


@step
def _build_zone_monthly_features(
    run: Run, level: str, years: range | None
) -> DataFrame:
    """Return the region code, shares and load parameters per zone and month for one level."""
    if level == REGION:
        shares = features.explode_months(
            load_region_codes(run).join(balance_shares(run), "region_code")
        )
        parameters = compute_metered_region_parameters(
            run, _build_demand_values(run, REGION, years)
        ).drop("region_code")
    else:
        shares = compute_metered_shares(
            run,
            lambda run: curves.explode_curve_values(
                summed_readings(run, years), "demand_mwh"
            ),
        )
        shares = shares.join(commune_regions(run), "commune")
        parameters = compute_metered_commune_parameters(
            run, _build_demand_values(run, COMMUNE, years)
        )
    monthly_features = shares.join(
        features.explode_months(parameters), [level, "month"], "full"
    )
    return run.stage(
        select_as_zones(
            monthly_features,
            level,
            "month",
            "region_code",
            *SHARE_INPUTS,
            *LOAD_PARAMETERS,
        )
    )


def metered_hours(
    run: Run,
    levels: tuple[str, ...] = BOTH_LEVELS,
    years: range | None = None,
    losses: Observation | None = None,
) -> DataFrame:
    """Return unscaled features, demand, load parameters and target for every zone-hour with complete inputs.

    If given, `losses` collects missing-input counts over all hours of the metered zones that have weather or demand.
    """
    daily_features, monthly_features, holidays, _ = run.together(
        lambda: build_zone_daily_features(run, levels, years),
        lambda: union_by_name(
            run.for_each(
                lambda level: _build_zone_monthly_features(run, level, years), levels
            )
        ),
        lambda: run.source("public_holidays"),
        lambda: commune_regions(run),
    )
    hourly_features = features.hourly_model_inputs(
        daily_features, monthly_features, holidays
    )
    if losses is not None:
        hourly_features = features.observe_missing_inputs(hourly_features, losses)
    return features.filter_complete_hours(hourly_features)


def build_split_features(
    run: Run, levels: tuple[str, ...], splits: Splits
) -> DataFrame:
    """Return the saved, unscaled feature table with splits assigned by year, building it if needed."""

    def build() -> DataFrame:
        hourly_features = metered_hours(run, levels, scaling.split_year_range(splits))
        return scaling.with_split(hourly_features, splits).select(
            *ZONE_KEYS, "ts", "split", *MODEL_INPUTS, *_DEMAND_COLUMNS
        )

    return run.save_or_resume("unscaled_training_set", build)


def build_splits_with_extremes(
    run: Run, levels: tuple[str, ...], splits: Splits
) -> tuple[DataFrame, Extremes]:
    """Return the output of `build_split_features` and the min and max training temperatures across all zones."""
    examples = build_split_features(run, levels, splits)
    return examples, scaling.fit_extremes(examples, TEMPERATURE_INPUTS)


def build_commune_examples(run: Run, splits: Splits) -> DataFrame:
    """Build the unscaled commune feature table with split labels, using regional shares instead of billing data.

    The data is joined and staged at daily grain, bucketed by commune so each task can sort its hourly rows in memory.
    """
    years = scaling.split_year_range(splits)
    daily_features, _ = run.together(
        lambda: build_zone_daily_features(run, (COMMUNE,), years),
        lambda: balance_shares(run),
    )
    with_splits = scaling.with_split(
        daily_features.withColumnRenamed("zone", "commune"), splits
    ).filter("load IS NOT NULL")
    with_regions = with_splits.join(commune_regions(run), "commune")
    enriched = with_day_flags(
        with_region_shares(run, with_regions), run.source("public_holidays")
    )
    num_buckets = estimate_task_count(
        run.spark,
        _WIDE_ROW_FACTOR * 24 * _build_demand_curves(run, COMMUNE, years).count(),
    )
    hourly_features = features.lagged_hours(
        stage_in_buckets(enriched, "commune", num_buckets, ["ts"])
    )
    columns = ["commune", "ts", "split", *SINGLE_LEVEL_INPUTS, "demand_mwh"]
    complete_rows = hourly_features.dropna(
        subset=[column for column in columns if column not in CYCLIC_INPUTS]
    )
    return complete_rows.withColumns(cyclic_features("ts")).select(*columns)


def write_commune_datasets(run: Run, splits: Splits, label: str) -> DataFrame:
    """Write the commune examples partitioned by split and commune, with temperatures and `target` scaled per commune.

    The datasets and their scalers are both saved under `label`.
    """
    examples = build_commune_examples(run, splits).withColumn(
        "demand", expr("demand_mwh")
    )
    scale_cols = [*TEMPERATURE_INPUTS, "demand"]
    scalers = run.save(
        "commune_scalers",
        scaling.fit_scaler(examples, ["commune"], scale_cols),
        label=label,
    )
    scaled = scaling.scale_per_key(
        examples, scalers.hint("shuffle_hash"), ["commune"], scale_cols
    ).selectExpr(
        "commune",
        "ts",
        "split",
        *SINGLE_LEVEL_INPUTS,
        "demand_mwh",
        "demand_min",
        "demand_max",
        "demand AS target",
    )
    return run.save("commune_training_sets", scaled, ["split", "commune"], label)


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a single unscaled feature table for regions and communes.

    Records how many hours have weather or demand in any zone, how many of those are dropped as incomplete, and
    how many are missing each input. An hour can be missing several inputs. The readings are scanned once. The
    weather grid is scanned once for its values and once for the files missing from its inventory.
    """
    run = Run(spark, data_dir, output_dir, sums_all_readings=True)
    observation = Observation()

    def save_features() -> DataFrame:
        hourly_features = metered_hours(run, losses=observation)
        return run.save(
            "model_features",
            hourly_features.select(*ZONE_KEYS, "ts", *MODEL_INPUTS, *_DEMAND_COLUMNS),
        )

    def count_unmetered() -> dict[str, int]:
        hour_counts = run.stage(count_unmetered_hours(run, BOTH_LEVELS))
        return features.count_unmetered_missing_inputs(
            hour_counts,
            union_by_name(
                [
                    _build_zone_monthly_features(run, level, None)
                    for level in BOTH_LEVELS
                ]
            ),
        )

    saved, unmetered_counts = run.together(save_features, count_unmetered)
    run.note(
        "lost_feature_hours",
        {
            name: count + unmetered_counts[name]
            for name, count in observation.get.items()
        },
    )
    return saved


def _write_numeric_features(
    run: Run,
    table_name: str,
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_cols: Sequence,
    columns: Sequence[str],
) -> None:
    """Write only the numeric model columns, ordered by `sort_cols` within each output partition.

    The cyclic features depend only on `ts`, so they are recomputed after the sort. Tasks are sized to sort in memory.
    """
    num_partitions = estimate_task_count(run.spark, _WIDE_ROW_FACTOR * df.count())
    sort_cols = [*partition_cols, *sort_cols]
    sorted_df = (
        df.drop(*CYCLIC_INPUTS)
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    numeric_df = sorted_df.withColumns(cyclic_features("ts")).selectExpr(
        *partition_cols, *columns
    )
    run.table(table_name, partition_by=partition_cols).replace(numeric_df)


def global_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = GLOBAL_SPLITS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Build the scaled training, validation and test sets for regions and communes combined.

    Each split is written twice: with its keys, and as a matrix of model inputs and target only. In the
    matrix, training rows are shuffled using `seed` and the other splits are sorted by zone and time. The
    fitted scaler is saved along with the input column order.
    """
    run = Run(spark, data_dir, output_dir)
    unscaled, extremes = build_splits_with_extremes(run, BOTH_LEVELS, splits)
    examples = unscaled.withColumns(scaling.scaled_columns(extremes))
    run.note("global_scaler", {"inputs": MODEL_INPUTS, "extremes": extremes})
    sort_cols = [
        when(
            expr(f"split = '{TRAIN}'"), scaling.shuffle_order([*ZONE_KEYS, "ts"], seed)
        ),
        *ZONE_KEYS,
        "ts",
    ]
    saved, _ = run.together(
        lambda: run.save("global_training_set", examples, ["split"]),
        lambda: _write_numeric_features(
            run,
            "global_training_matrix",
            examples,
            ["split"],
            sort_cols,
            [*MODEL_INPUTS, "target"],
        ),
    )
    return saved


def regional_training_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cases: Mapping[int, Splits] = REGIONAL_CASES,
) -> DataFrame:
    """Build region-only datasets for several split configurations, fitting a scaler on each one's training rows.

    Each case and split is written twice: with its keys, and as a float32 matrix of inputs and target only.
    """
    run = Run(spark, data_dir, output_dir)
    split_by_case = create_map(
        *(
            column
            for case_no, splits in cases.items()
            for column in (lit(case_no), scaling.split_label(splits))
        )
    )
    hourly_features = run.stage(
        metered_hours(run, (REGION,)).select(
            "zone", "ts", *SINGLE_LEVEL_INPUTS, *_DEMAND_COLUMNS
        )
    )
    with_splits = hourly_features.select(
        "*", explode(split_by_case).alias("case_no", "split")
    ).filter("split IS NOT NULL")
    scalers = run.save(
        "regional_scalers",
        scaling.fit_scaler(with_splits, ["case_no"], TEMPERATURE_INPUTS),
    )
    examples = scaling.scale_per_key(
        with_splits, scalers, ["case_no"], TEMPERATURE_INPUTS
    ).selectExpr(
        "case_no",
        "zone AS region",
        "ts",
        "split",
        *SINGLE_LEVEL_INPUTS,
        *_DEMAND_COLUMNS,
    )
    partition_cols = ["case_no", "split"]
    float_casts = [
        f"CAST({column} AS float) AS {column}"
        for column in (*SINGLE_LEVEL_INPUTS, "target")
    ]
    saved, _ = run.together(
        lambda: run.save("regional_training_cases", examples, partition_cols),
        lambda: _write_numeric_features(
            run,
            "regional_training_matrices",
            examples,
            partition_cols,
            ["region", "ts"],
            float_casts,
        ),
    )
    return saved


def commune_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Splits = COMMUNE_SPLITS,
) -> DataFrame:
    """Build a separately scaled dataset for every commune, partitioned so each split can be read independently."""
    return write_commune_datasets(
        Run(spark, data_dir, output_dir), splits, generate_label()
    )
