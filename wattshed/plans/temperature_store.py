"""Incrementally refresh stored zone temperatures from a weather archive that is delivered and corrected by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattshed.domain import REGION, ZONE_KEYS
from wattshed.functions.calendar import (
    in_months,
    truncate_to_month,
    month_start,
    months_through,
)
from wattshed.operators import weather
from wattshed.operators.joins import union_by_name
from wattshed.plans.run import Run
from wattshed.plans.territory import load_urban_areas, load_zone_geometries
from wattshed.plans.weather import compute_commune_centroids
from wattshed.session import checkpoint
from wattshed.sources.archive import list_file_fingerprints
from wattshed.sources.readers import coerce_types
from wattshed.sources.schemas import SCHEMAS

_HOURLY_SCHEMA = (
    "level string, zone string, ts timestamp_ntz, temp_c double, run_no int, month date"
)
_PROCESSED_MONTHS_SCHEMA = (
    "month date, files array<struct<path: string, stamp: bigint>>, run_no int"
)

# Matches the last path segment that contains a year and month, such as `t2m_2024_01.parquet` or `month=2024-01`.
_FILE_MONTH_REGEX = r".*/(?!part-)(?:[^/]*[^/\d])?(\d{4})[-_](\d{2})(?!\d)"


def _list_archive_files_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group the archive's `files` by the `month` parsed from their paths. Undated files get a null month."""
    parsed_files = list_file_fingerprints(spark, archive_dir).withColumns(
        {
            part: regexp_extract("path", _FILE_MONTH_REGEX, group).try_cast("int")
            for group, part in ((1, "y"), (2, "m"))
        }
    )
    files_agg = expr("sort_array(collect_list(struct(path, stamp))) AS files")
    return checkpoint(
        parsed_files.groupBy(month_start("y", "m").alias("month")).agg(files_agg)
    )


def _compute_temperatures_by_month(run: Run, grid: DataFrame) -> DataFrame:
    """Compute urban temperatures for regions and centroid temperatures for communes, independently for each month.

    A change to one month therefore never invalidates another. Months with the same cells share one cell selection.
    """
    region_shapes = load_zone_geometries(run, REGION), load_urban_areas(run, (REGION,))
    masks, points, inventory = run.together(
        lambda: checkpoint(weather.build_urban_masks(*region_shapes)),
        lambda: checkpoint(
            weather.compute_fallback_points(*region_shapes).unionByName(
                compute_commune_centroids(run)
            )
        ),
        lambda: checkpoint(weather.cell_inventory(grid)),
    )
    cell_set_hashes = inventory.groupBy("month").agg(
        bit_xor(xxhash64(*weather.CELL_KEY)).alias("cells")
    )
    month_groups = [
        months
        for _, months in cell_set_hashes.groupBy("cells")
        .agg(collect_list("month"))
        .collect()
    ]

    def select_cells(months: Sequence[date]) -> DataFrame:
        return checkpoint(
            weather.select_zone_cells(
                masks, points, inventory.filter(in_months("month", months))
            )
        )

    return weather.zonal_mean(
        grid,
        union_by_name(run.for_each(select_cells, month_groups or [[]])),
        by_period=True,
    ).drop("method")


def refresh_zone_temperatures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Refresh the region and commune temperatures in `output_dir`, reading only new or changed months.

    `archive_dir` (default: `weather_archive` in the data folder) contains one Parquet file or folder per month, named
    like `2024-01`. `first_month` and `last_month` use the same format and bound the requested range; an omitted bound
    defaults to the archive's first or last month. A state table tracks the source files of each stored month. Months
    with unchanged files are skipped, and a changed month overwrites only its own partition. Requested months missing
    from the archive are reported, as are files with no month in their path.

    Returns the full table, each row tagged with the `run_no` that computed it. `run_no` defaults to the next number.
    """
    run = Run(spark, data_dir, output_dir)
    temperature_table = run.table(
        "monthly_zone_temperatures", key=["month"], partition_by=["month"]
    )
    state_table = run.table("stored_weather_months", key=["month"])
    state_schema = StructType.fromDDL(_PROCESSED_MONTHS_SCHEMA)
    archive = _list_archive_files_by_month(
        spark, archive_dir or f"{data_dir}/weather_archive"
    )
    bounds = [
        coalesce(
            lit(bound and date.fromisoformat(f"{bound}-01")), default_agg("month")
        ).alias(name)
        for name, bound, default_agg in (
            ("first", first_month, F.min),
            ("last", last_month, F.max),
        )
    ]
    requested = (
        archive.agg(*bounds)
        .filter("first <= last")
        .select(explode(months_through("first", "last")).alias("month"))
    )
    pending = archive.join(requested, "month", "left_semi").join(
        state_table.read(state_schema), ["month", "files"], "left_anti"
    )
    pending, (latest_run_no,), *_ = run.together(
        lambda: checkpoint(pending),
        lambda: state_table.read(state_schema)
        .selectExpr("coalesce(max(run_no), 0)")
        .first(),
        lambda: run.report(
            "absent_weather_months", requested.join(archive, "month", "left_anti")
        ),
        lambda: run.report(
            "undated_weather_files",
            archive.filter("month IS NULL").select(inline("files")),
        ),
    )
    if month_paths := pending.selectExpr("month", "files.path").collect():
        if run_no is not None and run_no < latest_run_no:
            raise ValueError(f"run {run_no} cannot follow run {latest_run_no}")
        run_no_col = lit(latest_run_no + 1 if run_no is None else run_no)
        raw_grid = spark.read.parquet(
            *(path for _, paths in month_paths for path in paths)
        )
        grid = weather.celsius_grid(
            coerce_types(raw_grid, SCHEMAS["weather_grid"], "the weather archive")
        )
        temperatures = _compute_temperatures_by_month(
            run, grid.filter(in_months("ts", (month for month, _ in month_paths)))
        )
        # Write the state table last, so a failure between the upserts only makes the next run recompute these months.
        temperature_table.upsert(
            temperatures.withColumns(
                {"run_no": run_no_col, "month": truncate_to_month("ts")}
            )
        )
        state_table.upsert(pending.withColumn("run_no", run_no_col))

    # If a recomputed month yields no rows, the upsert leaves its stale rows behind. Filter them out by run number.
    recorded_runs = state_table.read(state_schema).selectExpr(
        "month", "run_no AS recorded"
    )
    stored = temperature_table.read(StructType.fromDDL(_HOURLY_SCHEMA)).join(
        recorded_runs, "month", "left"
    )
    return stored.filter("run_no >= coalesce(recorded, run_no)").select(
        *ZONE_KEYS, "ts", "temp_c", "run_no"
    )
