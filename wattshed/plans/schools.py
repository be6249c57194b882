"""Identify schools that buy electricity as large customers and are therefore absent from regulated billing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit

from wattshed.operators import linkage
from wattshed.operators.billing import parse_contract_rows
from wattshed.operators.joins import with_commune_key
from wattshed.operators.quality import value_counts
from wattshed.plans.run import Run, step
from wattshed.session import checkpoint, small_frame

# Published counts for the current edition of the registry: schools per ownership code, and active schools.
PUBLISHED_REGISTRY_COUNTS = {
    "cod_depe2": {1: 4696, 2: 7658, 3: 2183, 4: 70, 5: 2161},
    "estado_estab": {1: 12038},
}

_MATCHED_CONDITION = f"confidence IN {linkage.CONFIDENCE_CLASSES[:2]}"
_REPORT_FILTERS = {
    "matched_schools": _MATCHED_CONDITION,
    "schools_to_review": "confidence = 'review'",
    "unmatched_schools": "confidence = 'none'",
}


def _load_schools_with_aliases(run: Run) -> DataFrame:
    return linkage.with_school_aliases(
        linkage.active_schools(run.source("school_registry"))
    )


@step
def _load_customer_sites(run: Run) -> DataFrame:
    sites = checkpoint(
        linkage.customer_sites(parse_contract_rows(run.spread_source("contract_sales")))
    )
    return sites.filter("customer_key != ''")


def _load_schools_and_customers(run: Run) -> list[DataFrame]:
    def load_customers() -> DataFrame:
        customer_keys = _load_customer_sites(run).select("customer_key").distinct()
        return checkpoint(
            linkage.with_customer_aliases(linkage.with_education_flags(customer_keys))
        )

    return run.together(
        lambda: checkpoint(_load_schools_with_aliases(run)), load_customers
    )


def _find_best_matches(run: Run) -> DataFrame:
    """Return each active school with its best-matching customer. Names are deduplicated before scoring."""
    schools, customers = _load_schools_and_customers(run)
    distinct_names = schools.select("norm", "aliases", "tokens").distinct()
    return schools.join(
        linkage.best_customer_matches(distinct_names, customers), "norm"
    )


def _build_school_links(run: Run) -> DataFrame:
    matches, profiles = run.together(
        lambda: _find_best_matches(run),
        lambda: checkpoint(linkage.profile_customers(_load_customer_sites(run))),
    )
    return linkage.classify_matches(matches, profiles)


def school_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active school's normalised name and the aliases used for matching."""
    schools = _load_schools_with_aliases(Run(spark, data_dir))
    return schools.selectExpr(
        "rbd", "norm", "core", "array_join(aliases, '|') AS aliases"
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each large customer's name variants into one profile of locations, years, energy and education flags."""
    return linkage.profile_customers(_load_customer_sites(Run(spark, data_dir)))


def link_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school-customer pairs that share a distinctive token or whose customer operates schools."""
    schools, customers = _load_schools_and_customers(Run(spark, data_dir))
    pairs = linkage.candidate_pairs(schools.select("rbd", "tokens"), customers)
    return pairs.select("rbd", "customer_key", "shared_tokens", "educational")


def best_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each school's candidate customers by name similarity and return the best match."""
    return _find_best_matches(Run(spark, data_dir)).select(
        "rbd", "candidates", "customer_key", "score", "match_rule"
    )


def school_link_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the evidence for each active school's link: customer profile, matching aliases and any caveats.

    Writes CSV reports of matched, needs-review and unmatched schools, each sorted by confidence class and
    descending score. Also reports the row count per class and the schools with unknown ownership.
    """
    run = Run(spark, data_dir, output_dir)
    links = checkpoint(linkage.link_evidence(_build_school_links(run)))
    sort_keys = [
        array_position(lit(list(linkage.CONFIDENCE_CLASSES)), col("confidence")),
        desc("score"),
        "rbd",
    ]
    reports = {
        name: links.filter(condition).orderBy(*sort_keys)
        for name, condition in _REPORT_FILTERS.items()
    }
    reports["school_confidence_classes"] = value_counts(links, ["confidence"])
    reports["schools_of_unknown_ownership"] = links.filter(
        "ownership = 'unknown'"
    ).select("rbd", "school_name")
    run.for_each(lambda name: run.report(name, reports[name]), reports)
    return links


def link_schools_to_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine whether each active school is a large customer and assign a confidence class.

    Writes the same reports as `school_link_evidence`.
    """
    columns = [
        "rbd",
        "ownership",
        "customer_key",
        "score",
        "match_rule",
        "same_place",
        "confidence",
    ]
    return school_link_evidence(spark, data_dir, output_dir).selectExpr(
        *columns, f"{_MATCHED_CONDITION} AS matched"
    )


def school_linkage_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report counting schools and pupils likely to be on regulated tariffs, by commune and ownership."""
    run = Run(spark, data_dir, output_dir)
    links = with_commune_key(_build_school_links(run), "nom_com_rbd")
    summary = checkpoint(
        linkage.summarise_links(links, ["cod_com_rbd", "commune", "ownership"])
    )
    run.report("school_linkage_summary", summary)
    return summary


def registry_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows of the school registry by ownership code and by status."""
    return value_counts(
        Run(spark, data_dir).source("school_registry"), ["cod_depe2", "estado_estab"]
    )


def check_registry_counts(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, Mapping[int, int]] = PUBLISHED_REGISTRY_COUNTS,
) -> DataFrame:
    """Compare the registry's row counts with the published counts, keyed by column and code.

    A mismatch suggests an incomplete download or a different edition. It is flagged but does not fail the job.
    """
    expected_rows = [
        (column, code, count)
        for column, counts in expected.items()
        for code, count in counts.items()
    ]
    observed_counts = value_counts(
        Run(spark, data_dir).source("school_registry"), list(expected)
    )
    comparison = small_frame(
        spark, expected_rows, "column_name string, code int, expected bigint"
    ).join(
        observed_counts.selectExpr("column_name", "code", "row_count AS observed"),
        ["column_name", "code"],
        "left",
    )
    columns = [
        "column_name",
        "code",
        "observed",
        "expected",
        "observed = expected AS passed",
    ]
    return comparison.fillna({"observed": 0}).selectExpr(*columns)
