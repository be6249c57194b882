"""Gap filling, spatial imputation and projection of the monthly sector ledger."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wattshed.domain import (
    HISTORY_YEARS,
    SHARE_INPUTS,
    TARGET_YEARS,
    ZONE_KEYS,
    sector_columns,
    sql_list,
)
from wattshed.functions.geometry import BoundingBox
from wattshed.operators import donors, gaps, sectors, trends
from wattshed.operators.donors import LEDGER_KEY
from wattshed.operators.evaluation import explode_levels
from wattshed.operators.joins import map_codes, union_by_name, upsert_rows
from wattshed.operators.overrides import apply_overrides
from wattshed.operators.quality import (
    count_violations,
    is_invalid_share_sum,
    require_empty,
)
from wattshed.operators.shapes import filter_by_bbox
from wattshed.plans.billing import sector_ledger
from wattshed.plans.demand import meter_readings, aggregate_national_monthly_demand
from wattshed.plans.run import Corrections, Run, step
from wattshed.plans.territory import keyed_layer, keyed_shapes, located_communes
from wattshed.session import checkpoint
from wattshed.sources.readers import has_source

# Some distributors stop reporting early; their communes are estimated from this month to the end of the year.
PATCH_YEAR = HISTORY_YEARS[-1]
PATCH_FIRST_MONTH = 7

# Excludes the oceanic islands and the Antarctic territory.
MAINLAND_BBOX = BoundingBox(west=-76, south=-56)


@step
def _build_gap_filled_ledger(run: Run) -> DataFrame:
    return checkpoint(gaps.fill_gaps(sector_ledger(run)))


def _split_unbilled_and_billed(run: Run) -> tuple[DataFrame, DataFrame]:
    """Split the communes that have a geometry into those absent from the ledger and those present in it."""
    communes, ledger = run.together(
        lambda: located_communes(run), lambda: sector_ledger(run)
    )
    billed = ledger.select("commune").distinct()
    return communes.join(billed, "commune", "left_anti"), communes.join(
        billed, "commune", "left_semi"
    )


def _build_imputed_ledger(run: Run) -> DataFrame:
    donor_pairs, filled_ledger = run.together(
        lambda: checkpoint(donors.nearest_donors(*_split_unbilled_and_billed(run))),
        lambda: _build_gap_filled_ledger(run),
    )
    return donors.estimate_from_donors(donor_pairs, filled_ledger)


def _build_completed_ledger(run: Run) -> DataFrame:
    """Union the billed and imputed communes, tagging each row with its `origin`."""
    imputed = _build_imputed_ledger(run).selectExpr(
        *LEDGER_KEY, "region", "mwh", "'imputed' AS origin"
    )
    return (
        _build_gap_filled_ledger(run)
        .selectExpr(*LEDGER_KEY, "region", "mwh", "'billed' AS origin")
        .union(imputed)
    )


def _estimate_year_end_months(run: Run, year: int, first_month: int) -> DataFrame:
    start_date = date(year, first_month, 1)
    donor_pairs = checkpoint(
        donors.year_end_donors(located_communes(run), sector_ledger(run), start_date)
    )
    year_end_ledger = _build_gap_filled_ledger(run).filter(
        col("month").between(start_date, date(year, 12, 1))
    )
    return donors.estimate_from_donors(donor_pairs, year_end_ledger)


def _apply_corrections(run: Run, ledger: DataFrame) -> DataFrame:
    rules = run.corrections
    if rules is None and has_source(run.spark, run.data_dir, "ledger_corrections"):
        rules = run.source("ledger_corrections")
    if rules is None:
        return ledger
    ledger = run.stage(ledger)
    return apply_overrides(
        ledger, rules if isinstance(rules, DataFrame) else rules(ledger)
    )


def build_corrected_ledger(run: Run) -> DataFrame:
    """Upsert year-end estimates into the completed ledger and apply the run's corrections.

    The corrections receive a ledger whose `origin` is `billed`, `imputed` or `patched`.
    """
    completed, estimates = run.together(
        lambda: _build_completed_ledger(run),
        lambda: _estimate_year_end_months(run, PATCH_YEAR, PATCH_FIRST_MONTH),
    )
    patches = estimates.drop("donors").withColumn("origin", lit("patched"))
    return _apply_corrections(run, upsert_rows(completed, patches, LEDGER_KEY))


def with_ledger_shares(monthly_energy: DataFrame) -> DataFrame:
    """Add the share input columns to each commune's monthly sector and total MWh."""
    return sectors.with_sector_shares(
        sectors.with_zone_share(checkpoint(monthly_energy), "month", "mwh"), "mwh"
    )


def build_projected_ledger(run: Run, years: Sequence[int]) -> DataFrame:
    """Project each commune's monthly sector energy and shares to `years` from trends in the corrected ledger.

    Null values are ignored, and a sector with no remaining values is projected as 0.
    """
    return with_ledger_shares(
        trends.project_months(build_corrected_ledger(run), "commune", years)
    )


def count_billing_coverage(run: Run) -> dict[str, int]:
    """Count the communes that have billing data and those imputed from neighbours."""
    billed = sector_ledger(run).selectExpr("commune", "true AS billed").distinct()
    communes = billed.join(located_communes(run), "commune", "full")
    return (
        communes.selectExpr(
            "count(billed) AS billed", "count_if(billed IS NULL) AS imputed"
        )
        .first()
        .asDict()
    )


def compute_metered_shares(
    run: Run, demand: Callable[[Run], DataFrame] = meter_readings
) -> DataFrame:
    """Compute each billed commune's monthly sector shares and its share of metered national demand.

    A job that has already aggregated the readings can supply them through `demand` to avoid another scan.
    """
    ledger, national_demand = run.together(
        lambda: sector_ledger(run),
        lambda: checkpoint(aggregate_national_monthly_demand(demand(run))),
    )
    return sectors.metered_zone_shares(ledger, national_demand)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's fraction of a region's annual billed energy, per sector."""
    return gaps.seasonal_weights(sector_ledger(Run(spark, data_dir)))


def fill_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each commune's missing months using a complete year, regional seasonality or linear interpolation."""
    return gaps.fill_gaps(sector_ledger(Run(spark, data_dir)))


def nearest_donor_communes(
    spark: SparkSession, data_dir: str, k: int = donors.DEFAULT_DONOR_COUNT
) -> DataFrame:
    """Find the `k` nearest billed communes for each unbilled commune."""
    donor_pairs = donors.nearest_donors(
        *_split_unbilled_and_billed(Run(spark, data_dir)), k
    )
    return donor_pairs.select("commune", "donor_rank", "donor", "distance_m")


def similar_area_donor(
    spark: SparkSession, data_dir: str, tolerance: float = donors.AREA_TOLERANCE
) -> DataFrame:
    """Match each unbilled commune to the nearest billed one of similar area, falling back to the nearest overall."""
    return donors.similar_donors(
        *_split_unbilled_and_billed(Run(spark, data_dir)), tolerance
    )


def impute_unbilled_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the monthly sector energy of unbilled communes from their neighbours' energy density."""
    return _build_imputed_ledger(Run(spark, data_dir))


def patch_ledger_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PATCH_YEAR,
    first_month: int = PATCH_FIRST_MONTH,
) -> DataFrame:
    """Write the completed ledger, then upsert neighbour estimates for communes whose billing ends early in `year`."""
    run = Run(spark, data_dir, output_dir)
    saved_ledger, estimates = run.together(
        lambda: run.save("completed_ledger", _build_completed_ledger(run)),
        lambda: _estimate_year_end_months(run, year, first_month),
    )
    table = run.table("completed_ledger", key=LEDGER_KEY)
    table.upsert(donors.with_change_type(estimates, saved_ledger))
    return table.read(saved_ledger.schema)


def project_commune_ledger(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = TARGET_YEARS,
    corrections: Corrections = None,
) -> DataFrame:
    """Project each commune's corrected sector energy to `years`, one trend per calendar month, and derive shares."""
    projected = build_projected_ledger(
        Run(spark, data_dir, corrections=corrections), years
    )
    return projected.select(
        "commune", "month", *sector_columns("mwh"), "total_mwh", *SHARE_INPUTS
    )


def commune_monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share inputs per billed commune and month, validating that sector shares sum to 1 or 0."""
    shares = compute_metered_shares(Run(spark, data_dir))
    shares = checkpoint(
        shares.select("commune", "month", "total_mwh", "national_mwh", *SHARE_INPUTS)
    )
    require_empty(
        shares.filter(is_invalid_share_sum(" + ".join(sector_columns("share")))),
        "Sector shares add up to 1 or 0",
    )
    return shares


def resolve_commune_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (HISTORY_YEARS[-1], TARGET_YEARS[-1]),
) -> DataFrame:
    """Return every commune's monthly shares for `years`, regardless of billing coverage.

    An unbilled commune uses the history of a neighbour of similar area, and years outside that
    history are projected. Communes with neither billing data nor a geometry are written to a report.
    """
    run = Run(spark, data_dir, output_dir)

    def build_monthly_history() -> DataFrame:
        pivoted = sectors.with_total(
            sectors.pivot_sectors(
                _build_gap_filled_ledger(run), ["commune", "month"], "mwh"
            ),
            "mwh",
        )
        return checkpoint(
            sectors.with_zone_share(pivoted, "month", "mwh").withColumnRenamed(
                "commune", "source"
            )
        )

    def build_share_requests() -> DataFrame:
        donor_mapping = donors.similar_donors(
            *_split_unbilled_and_billed(run)
        ).selectExpr("commune AS zone", "donor AS source")
        identity_mapping = (
            sector_ledger(run)
            .selectExpr("commune AS zone", "commune AS source")
            .distinct()
        )
        layer = keyed_layer(run, "commune_layer")
        zone_years = layer.selectExpr(
            "commune AS zone", f"explode(array({sql_list(years)})) AS year"
        )
        return checkpoint(map_codes(zone_years, identity_mapping.union(donor_mapping)))

    history, requests = run.together(build_monthly_history, build_share_requests)
    run.report(
        "unanswered_share_requests", requests.filter("source IS NULL").drop("source")
    )
    return trends.resolve_shares(requests, history).withColumnRenamed("zone", "commune")


def ledger_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed GWh by year and sector at commune, region (as billed) and national level."""
    return sectors.annual_gwh(
        explode_levels(sector_ledger(Run(spark, data_dir))),
        ZONE_KEYS,
        "month",
        "ledger_rows",
    )


def check_projection_invariants(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = TARGET_YEARS,
    corrections: Corrections = None,
) -> DataFrame:
    """Count violations of the invariants that the projected ledger must satisfy before reconstruction."""
    projected = build_projected_ledger(
        Run(spark, data_dir, corrections=corrections), years
    )
    row_checks = {
        "sector_shares_add_up": is_invalid_share_sum(
            " + ".join(sector_columns("share"))
        ),
        "energy_is_finite": expr("NOT coalesce(total_mwh < double('inf'), false)"),
        "energy_is_positive": expr("total_mwh <= 0"),
    }
    zone_share_sums = projected.groupBy("month").agg(
        expr("sum(zone_share) AS zone_shares")
    )
    month_counts = projected.groupBy("commune", F.year("month")).count()
    return union_by_name(
        [
            count_violations(projected, row_checks),
            count_violations(
                zone_share_sums,
                {"zone_shares_add_up": is_invalid_share_sum("zone_shares")},
            ),
            count_violations(
                month_counts, {"years_have_twelve_months": expr("count != 12")}
            ),
        ]
    )


def mainland_energy_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = HISTORY_YEARS[-1],
    box: BoundingBox = MAINLAND_BBOX,
) -> DataFrame:
    """Write a map layer of billed energy for `year`. Unbilled mainland communes are kept with null values."""
    run = Run(spark, data_dir, output_dir)
    energy = sectors.sum_sectors(
        sector_ledger(run).filter(F.year("month") == year), ["commune"], "mwh"
    )
    mainland = filter_by_bbox(keyed_shapes(run, "commune_layer"), box).select(
        "commune", "region", "geometry"
    )
    return run.save(
        "mainland_energy_layer", mainland.join(energy, "commune", "left")
    ).drop("geometry")
