"""Builds a monthly ledger of energy by sector from the two raw billing feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lower, struct, upper

from wattshed.domain import OTHER_SECTOR, sector_columns, sql_list
from wattshed.functions.calendar import month_start
from wattshed.functions.numbers import convert_energy, parse_locale_number
from wattshed.functions.text import (
    REGION_PREFIXES,
    canonical_name,
    repair_encoding,
    strip,
)
from wattshed.operators.sectors import pivot_sectors, split_category, with_total

PLACE_MONTH = ("month", "region", "billed_name")

# Substrings of a large customer's declared economic sector that determine its sector. The first match wins.
DECLARED_SECTOR_WORDS = {
    "I": ("industrial", "minero"),
    "C": ("comercial",),
    "P": ("público", "publico", "servicio"),
    "T": ("transporte",),
}

# Substrings of the company name that override the declared sector. The first match wins.
COMPANY_NAME_WORDS = {
    "T": ("METRO", "EFE"),
    "P": ("HOSPITAL", "CLINICA", "UNIVERSIDAD", "SALUD"),
    "C": (
        "MALL",
        "SUPERMERCADO",
        "INMOBILIARIA",
        "CENCOSUD",
        "WALMART",
        "FALABELLA",
        "SODIMAC",
    ),
}

# Regulated billing does not distinguish public from commercial customers, so this fraction is assumed to be public.
PUBLIC_FRACTION = 0.5


def _with_clean_places(
    df: DataFrame, replacements: Mapping[str, str] | None
) -> DataFrame:
    """Standardise `region` and add `billed_name`, using a generator so that later filters do not re-evaluate them."""
    region = canonical_name("typed_region", REGION_PREFIXES, replacements).alias(
        "region"
    )
    place_cols = inline(
        array(struct(region, canonical_name("comuna").alias("billed_name")))
    )
    return df.withColumnRenamed("region", "typed_region").select("*", place_cols)


def clean_tariff_rows(
    feed: DataFrame, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `month` and an encoding-repaired, standardised `region` and `billed_name` to regulated billing rows.

    `replacements` maps substrings of upper-case region names to their substitutes.
    """
    repaired = feed.withColumns(
        {name: repair_encoding(name) for name in ("region", "comuna")}
    )
    cleaned = _with_clean_places(repaired, replacements).withColumn(
        "month", month_start("anio", "mes")
    )
    return cleaned.withColumnsRenamed(
        {"tipo_clientes": "customer_type", "energia_kwh": "kwh"}
    )


def parse_contract_rows(
    feed: DataFrame, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse large-customer sales rows. Rows missing the energy, place or sector get a null `mwh`.

    Callers drop those rows after aggregating, because a filter here would make Spark parse every row twice.
    """
    required_cols = (
        "typed_region",
        "billed_name",
        "sector_economico",
        "subsector_economico",
    )
    is_valid = " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
    parsed = _with_clean_places(feed, replacements).withColumns(
        {
            "month": month_start("anio", "nro_mes"),
            "mwh": parse_locale_number("retiro_energia_mwh"),
        }
    )
    return parsed.selectExpr(
        "anio AS year",
        *PLACE_MONTH,
        "razon_social_cliente AS customer",
        "sector_economico AS economic_sector",
        "subsector_economico AS subsector",
        f"IF({is_valid}, mwh, NULL) AS mwh",
    )


def _first_match_sql(
    column: str, keywords_by_sector: Mapping[str, Sequence[str]]
) -> str:
    branches = (
        "WHEN "
        + " OR ".join(f"contains({column}, '{keyword}')" for keyword in keywords)
        + f" THEN '{sector}'"
        for sector, keywords in keywords_by_sector.items()
    )
    return f"CASE {' '.join(branches)} END"


def with_customer_sector(sales: DataFrame) -> DataFrame:
    """Add `sector`, derived in priority order from the company name, two subsector exceptions and the declared sector."""
    normalised_cols = {
        "company": upper("customer"),
        "declared": lower(strip("economic_sector")),
        "declared_detail": lower(strip("subsector")),
    }
    subsector_rule = """CASE
        WHEN declared = 'comercial' AND declared_detail = 'industrias varias' THEN 'I'
        WHEN declared = 'transporte' AND declared_detail IS DISTINCT FROM 'terrestre' THEN 'C' END"""
    rules = (
        _first_match_sql("company", COMPANY_NAME_WORDS),
        subsector_rule,
        _first_match_sql("declared", DECLARED_SECTOR_WORDS),
    )
    sector = expr(f"coalesce({sql_list(rules)}, '{OTHER_SECTOR}')")
    return (
        sales.withColumns(normalised_cols)
        .withColumn("sector", sector)
        .drop(*normalised_cols)
    )


def tariff_energy(
    feed: DataFrame, public_fraction: float = PUBLIC_FRACTION
) -> DataFrame:
    """Return the raw regulated feed's signed `mwh` by month, place and `sector`, with the source `row_count`.

    Rows are pre-aggregated by raw spelling, so each spelling is cleaned once per month rather than once per row.
    """
    grouped = feed.groupBy("anio", "mes", "region", "comuna", "tipo_clientes")
    totals = grouped.agg(
        expr("sum(energia_kwh) AS energia_kwh"), expr("count(*) AS row_count")
    )
    energy = clean_tariff_rows(totals).withColumn(
        "mwh", convert_energy("coalesce(kwh, 0D)", "kWh", "MWh")
    )
    weights = {
        "Residencial": {"R": 1.0},
        "No Residencial": {"C": 1.0 - public_fraction, "P": public_fraction},
    }
    return split_category(energy, "customer_type", "mwh", weights)


def billed_energy(
    tariff_feed: DataFrame,
    contract_feed: DataFrame,
    public_fraction: float = PUBLIC_FRACTION,
) -> DataFrame:
    """Sum signed MWh by month, place and sector over the valid rows of both raw feeds."""
    tariff = tariff_energy(tariff_feed, public_fraction)
    contracts = with_customer_sector(parse_contract_rows(contract_feed))
    columns = (*PLACE_MONTH, "sector", "mwh")
    combined = tariff.select(*columns).unionByName(contracts.select(*columns))
    return (
        combined.groupBy(*PLACE_MONTH, "sector")
        .agg(expr("sum(mwh) AS mwh"))
        .filter("mwh IS NOT NULL")
    )


def with_exclusion_reason(energy: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add `left_out`: the reason a row of matched billed energy is excluded from the ledger, or null if included."""
    reason = f"""CASE
        WHEN month IS NULL THEN 'invalid month'
        WHEN year(month) NOT IN ({sql_list(years)}) THEN 'outside the ledger years'
        WHEN region IS NULL OR billed_name IS NULL THEN 'unknown place'
        WHEN sector = '{OTHER_SECTOR}' THEN 'no sector'
        WHEN commune IS NULL THEN 'unmatched name' END"""
    return energy.withColumn("left_out", expr(reason))


def sector_ledger(energy: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per month and billed place. Absolute values are taken after summing, so credits offset charges."""
    included = with_exclusion_reason(energy, years).filter("left_out IS NULL")
    pivoted = pivot_sectors(included, [*PLACE_MONTH, "commune"], "mwh")
    return with_total(
        pivoted.withColumns(
            {column: F.abs(column) for column in sector_columns("mwh")}
        ),
        "mwh",
    )
