"""Clean the two billing feeds and merge them into the monthly sector ledger."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattshed.domain import HISTORY_YEARS
from wattshed.operators import billing
from wattshed.operators.fuzzy import DEFAULT_THRESHOLD, best_dictionary_match
from wattshed.operators.joins import map_codes
from wattshed.plans.demand import metered_communes
from wattshed.plans.run import Run, step
from wattshed.plans.territory import load_region_codes
from wattshed.session import checkpoint
from wattshed.sources.readers import read_lookup


def _match_billed_to_metered_names(
    run: Run, billing_df: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fuzzy-match billed names to metered communes, returning `billed_name, commune, score` for each match."""
    names = (
        billing_df.selectExpr("billed_name AS name")
        .filter("name IS NOT NULL")
        .distinct()
    )
    dictionary = metered_communes(run).selectExpr("commune AS entry").distinct()
    return best_dictionary_match(names, dictionary, threshold).toDF(
        "billed_name", "commune", "score"
    )


@step
def _build_matched_billing(run: Run) -> DataFrame:
    """Return all billed energy per month, location and sector, with the metered `commune` where one matches."""
    billed_energy, _ = run.together(
        lambda: checkpoint(
            billing.billed_energy(
                run.source("tariff_billing"), run.spread_source("contract_sales")
            )
        ),
        lambda: metered_communes(run),
    )
    return billed_energy.join(
        _match_billed_to_metered_names(run, billed_energy), "billed_name", "left"
    )


@step
def sector_ledger(run: Run) -> DataFrame:
    """Return the saved sector ledger for `HISTORY_YEARS`, building it if needed."""
    return run.save_or_resume(
        "sector_ledger",
        lambda: billing.sector_ledger(_build_matched_billing(run), HISTORY_YEARS),
    )


def clean_tariff_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region_aliases: str | None = None,
    respellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean and normalize the place names in the regulated billing feed, and save it with region codes.

    Codes come from the region layer, or from `region_aliases`, a JSON file with a single object mapping
    region names to codes. Unmapped region names are reported with their row counts.
    """
    run = Run(spark, data_dir, output_dir)
    region_codes = (
        read_lookup(spark, region_aliases, "region", "region_code")
        if region_aliases
        else load_region_codes(run)
    )
    with_codes = map_codes(
        billing.clean_tariff_rows(run.spread_source("tariff_billing"), respellings),
        region_codes,
    )
    cleaned = run.save(
        "clean_tariff_billing",
        with_codes.select(
            "month", "region", "region_code", "billed_name", "customer_type", "kwh"
        ),
    )
    unmapped = cleaned.filter("region IS NOT NULL AND region_code IS NULL")
    run.report("regions_without_code", unmapped.groupBy("region").count())
    return cleaned


def clean_contract_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    respellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the large-customer sales feed, save the valid rows and record how many were dropped."""
    run = Run(spark, data_dir, output_dir)
    observation = Observation()
    parsed = billing.parse_contract_rows(
        run.spread_source("contract_sales"), respellings
    )
    with_codes = map_codes(parsed, load_region_codes(run)).observe(
        observation,
        expr("count(*) AS received"),
        expr("count_if(mwh IS NULL) AS dropped"),
    )
    columns = [
        "year",
        "month",
        "customer",
        "region",
        "region_code",
        "billed_name",
        "economic_sector",
        "subsector",
    ]
    cleaned = run.save(
        "clean_contract_sales",
        with_codes.filter("mwh IS NOT NULL").select(*columns, "mwh"),
    )
    run.note("dropped_contract_sales", observation.get)
    return cleaned


def classify_customer_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sector classification rules to each distinct customer, declared sector and subsector."""
    sales = Run(spark, data_dir).source("contract_sales")
    customers = sales.selectExpr(
        "razon_social_cliente AS customer",
        "sector_economico AS economic_sector",
        "subsector_economico AS subsector",
    )
    customer_counts = customers.groupBy(*customers.columns).agg(
        expr("count(*) AS row_count")
    )
    return billing.with_customer_sector(customer_counts).select(
        *customers.columns, "sector", "row_count"
    )


def match_commune_names(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fuzzy-match each commune name in the billing feeds to a metered commune, tolerating typos and word order."""
    run = Run(spark, data_dir)
    tariff = billing.clean_tariff_rows(
        run.source("tariff_billing").dropDuplicates(["comuna"])
    )
    contracts = billing.parse_contract_rows(run.spread_source("contract_sales"))
    combined = tariff.selectExpr("billed_name", "0D AS mwh").union(
        contracts.select("billed_name", "mwh")
    )
    spellings = combined.groupBy("billed_name").agg(F.max("mwh"))
    spellings, _ = run.together(
        lambda: checkpoint(spellings), lambda: metered_communes(run)
    )
    names = spellings.dropna().select("billed_name")
    return names.join(
        _match_billed_to_metered_names(run, names, threshold), "billed_name", "left"
    )


def build_sector_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = HISTORY_YEARS,
) -> DataFrame:
    """Build and save a ledger of MWh per month, commune and sector from both raw billing feeds.

    Reports the billed names that match no metered commune, and the total energy per exclusion reason.
    """
    run = Run(spark, data_dir, output_dir)
    billed_energy = checkpoint(_build_matched_billing(run))
    sum_mwh = expr("sum(mwh) AS mwh")
    unmatched = (
        billed_energy.filter("billed_name IS NOT NULL AND commune IS NULL")
        .groupBy("billed_name")
        .agg(sum_mwh)
    )
    excluded = (
        billing.with_exclusion_reason(billed_energy, years)
        .dropna(subset="left_out")
        .groupBy("left_out")
        .agg(sum_mwh)
    )
    ledger, *_ = run.together(
        lambda: run.save("sector_ledger", billing.sector_ledger(billed_energy, years)),
        lambda: run.report("unmatched_billed_names", unmatched),
        lambda: run.report("energy_left_out", excluded),
    )
    return ledger
