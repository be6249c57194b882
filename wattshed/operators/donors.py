"""Impute the energy consumption of communes from neighbouring donor communes.

Commune DataFrames have the columns `commune, region, area_km2, x_m, y_m`. Ledgers are in long format:
`commune, month, sector, mwh`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wattshed.operators.joins import fan_out, top_n_per_key
from wattshed.operators.nearest import nearest_sites

LEDGER_KEY = ("commune", "month", "sector")

DEFAULT_DONOR_COUNT = 3
AREA_TOLERANCE = 0.3

# Row count per commune in a ten-year ledger.
_ROWS_PER_DONOR = 600


def _match_donors(
    targets: DataFrame,
    donors: DataFrame,
    k: int,
    area_band: tuple[float, float] | None = None,
) -> DataFrame:
    spatial_exprs = ("x_m AS x", "y_m AS y", "area_km2 AS size")
    points = targets.selectExpr(
        "struct(commune, region, area_km2) AS point", *spatial_exprs
    )
    sites = donors.selectExpr("struct(commune, area_km2) AS site", *spatial_exprs)
    return nearest_sites(points, sites, k, area_band).selectExpr(
        "point.*",
        "rank AS donor_rank",
        "site.commune AS donor",
        "site.area_km2 AS donor_area_km2",
        "distance AS distance_m",
    )


def nearest_donors(
    targets: DataFrame, donors: DataFrame, k: int = DEFAULT_DONOR_COUNT
) -> DataFrame:
    """Match each target to its `k` nearest donors, breaking ties by smallest key. Targets must not be donors."""
    return _match_donors(targets, donors, k)


def nearest_other_donors(
    targets: DataFrame, donors: DataFrame, k: int = DEFAULT_DONOR_COUNT
) -> DataFrame:
    """Like `nearest_donors`, but targets may also be donors. Self-matches are excluded and the rank is dropped."""
    candidates = _match_donors(targets, donors, k + 1).filter("donor != commune")
    return top_n_per_key(candidates, ["commune"], ["donor_rank"], keep=k).drop(
        "donor_rank"
    )


def similar_donors(
    targets: DataFrame, donors: DataFrame, tolerance: float = AREA_TOLERANCE
) -> DataFrame:
    """Match each target to the nearest donor of similar area, falling back to the nearest donor overall."""
    similar = _match_donors(
        targets, donors, 1, (1 - tolerance, 1 + tolerance)
    ).withColumn("similar_area", lit(True))
    fallback = _match_donors(targets, donors, 1).withColumn("similar_area", lit(False))
    best_matches = top_n_per_key(
        similar.unionByName(fallback), ["commune"], ["similar_area DESC"]
    )
    return best_matches.selectExpr(
        "commune",
        "donor",
        "similar_area",
        "distance_m",
        "try_divide(donor_area_km2, area_km2) AS area_ratio",
    )


def estimate_from_donors(matches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Estimate each target's energy as its area times the inverse-distance-weighted energy per area of its donors.

    Only donors with data for a month contribute to it; the `donors` column holds their count.
    """
    weight = "1 / (distance_m + 1)"
    donor_ledger = ledger.selectExpr("commune AS donor", "month", "sector", "mwh")
    contributions = fan_out(
        donor_ledger, matches, ["donor"], _ROWS_PER_DONOR, spread_by="month"
    )
    return contributions.groupBy(*LEDGER_KEY, "region").agg(
        expr(
            f"sum({weight} * mwh * try_divide(area_km2, donor_area_km2)) / sum({weight}) AS mwh"
        ),
        expr("CAST(count(*) AS int) AS donors"),
    )


def year_end_donors(communes: DataFrame, ledger: DataFrame, start: date) -> DataFrame:
    """Match communes whose billing does not span the year of `start` to other communes billed on or after `start`."""
    billing_ranges = ledger.groupBy("commune").agg(
        expr("min(month) AS first_month"), expr("max(month) AS last_month")
    )
    billed = communes.join(billing_ranges, "commune")
    incomplete = billed.filter(
        f"first_month > DATE '{start.year}-01-01' OR last_month < DATE '{start.year}-12-01'"
    )
    return nearest_other_donors(
        incomplete, billed.filter(f"last_month >= DATE '{start}'")
    )


def with_change_type(estimates: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark each estimate as `updated` or `inserted`. A row that an earlier patch inserted stays `inserted`."""
    joined = estimates.join(
        existing.select(*LEDGER_KEY, "origin"), list(LEDGER_KEY), "left"
    )
    return joined.selectExpr(
        *LEDGER_KEY,
        "region",
        "mwh",
        "IF(origin != 'inserted', 'updated', 'inserted') AS origin",
    )
