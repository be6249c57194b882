"""Sector-level energy transformations: pivots, totals and shares."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    try_element_at,
    when,
)

from wattshed.domain import BALANCE_SECTORS, OTHER_SECTOR, SECTORS, sector_columns
from wattshed.functions.numbers import convert_energy, row_total, share_of


def pivot_sectors(
    df: DataFrame, keys: Sequence[str], measure: str, *extra_aggs: Column
) -> DataFrame:
    """Sum `measure` per key into one column per sector (0 if missing), along with any `extra_aggs`."""
    sector_sums = [
        expr(
            f"coalesce(sum({measure}) FILTER (WHERE sector = '{sector.upper()}'), 0D) AS {measure}_{sector}"
        )
        for sector in SECTORS
    ]
    return df.groupBy(*keys).agg(*sector_sums, *extra_aggs)


def unpivot_sectors(df: DataFrame, id_cols: Sequence[str], measure: str) -> DataFrame:
    """Unpivot the five sector columns of `measure` into five rows of `sector` and `measure`."""
    stack_args = ", ".join(
        f"'{sector.upper()}', {measure}_{sector}" for sector in SECTORS
    )
    return df.selectExpr(
        *id_cols, f"stack({len(SECTORS)}, {stack_args}) AS (sector, {measure})"
    )


def with_total(df: DataFrame, measure: str) -> DataFrame:
    """Add `total_<measure>`, the sum of the five sector columns."""
    return df.withColumn(f"total_{measure}", row_total(sector_columns(measure)))


def sum_sectors(
    df: DataFrame, keys: Sequence[str | Column], measure: str, *extra_aggs: Column
) -> DataFrame:
    """Sum the total and the five sector columns of `measure` per key, along with any `extra_aggs`."""
    sums = [
        expr(f"sum({column}) AS {column}")
        for column in (f"total_{measure}", *sector_columns(measure))
    ]
    return df.groupBy(*keys).agg(*sums, *extra_aggs)


def annual_gwh(
    df: DataFrame, keys: Sequence[str], time_col: str = "ts", count_col: str = "hours"
) -> DataFrame:
    """Aggregate total and sector GWh per key and `year`, counting non-null rows in `count_col`.

    Null values are ignored, and the totals are not scaled up to compensate.
    """
    annual_df = sum_sectors(
        df,
        [*keys, expr(f"year({time_col}) AS year")],
        "mwh",
        expr(f"count(total_mwh) AS {count_col}"),
    )
    source_cols = {"total_gwh": "total_mwh"} | {
        f"gwh_{sector}": f"mwh_{sector}" for sector in SECTORS
    }
    gwh_cols = {
        gwh: convert_energy(f"coalesce({mwh}, 0D)", "MWh", "GWh")
        for gwh, mwh in source_cols.items()
    }
    return annual_df.withColumns(gwh_cols).drop(*source_cols.values())


def split_category(
    df: DataFrame,
    category_col: str,
    measure: str,
    weights: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Allocate each row's `measure` to sectors using its category's weights; unmapped categories go to `Other`."""
    weight_map = expr(f"map('{OTHER_SECTOR}', 1D)")
    for category, sector_weights in weights.items():
        map_args = [lit(item) for entry in sector_weights.items() for item in entry]
        weight_map = when(
            col(category_col) == category, create_map(*map_args)
        ).otherwise(weight_map)
    exploded_df = df.select("*", explode(weight_map).alias("sector", "weight"))
    return exploded_df.withColumn(measure, expr(f"{measure} * weight")).drop("weight")


def with_sector_shares(df: DataFrame, measure: str) -> DataFrame:
    """Add each sector's share of the row's total."""
    return df.withColumns(
        {f"share_{s}": share_of(f"{measure}_{s}", f"total_{measure}") for s in SECTORS}
    )


def with_zone_share(df: DataFrame, period_col: str, measure: str) -> DataFrame:
    """Add `zone_share`, the row's total divided by the total of all zones in the same period.

    The period totals are aggregated and joined back; a window would put a whole period in one task.
    """
    totals_df = df.groupBy(period_col).agg(expr(f"sum(total_{measure}) AS all_zones"))
    shares_df = df.join(totals_df, period_col).withColumn(
        "zone_share", share_of(f"total_{measure}", "all_zones")
    )
    return shares_df.drop("all_zones")


def metered_zone_shares(billing_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Compute monthly sector shares per commune, and its billed energy as a share of `national_mwh`.

    Billing and metering are separate sources, so the zone shares need not add up to 1.
    Months without metered demand are excluded.
    """
    billed_df = with_sector_shares(
        sum_sectors(billing_df, ["commune", "month"], "mwh"), "mwh"
    )
    metered_df = billed_df.join(national_df.filter("national_mwh != 0"), "month")
    return metered_df.withColumn("zone_share", expr("total_mwh / national_mwh"))


def pivot_balance(balance_df: DataFrame) -> DataFrame:
    """Pivot the non-null energy balance rows to GWh per `region_code` and `year`, with one column per sector."""
    sector_map = create_map(
        *(lit(item) for entry in BALANCE_SECTORS.items() for item in entry)
    )
    df = balance_df.selectExpr("region_code", "anio AS year", "sector", "valor AS gwh")
    df = df.withColumn("sector", try_element_at(sector_map, "sector")).dropna(
        subset=["sector", "gwh"]
    )
    return with_total(pivot_sectors(df, ["region_code", "year"], "gwh"), "gwh")
