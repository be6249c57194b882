"""Name-based record linkage between the school registry and large electricity customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from wattshed.domain import sql_list
from wattshed.functions import names
from wattshed.functions.text import name_join_key, strip
from wattshed.operators.joins import top_n_per_key, cross_join_items, salted_join
from wattshed.operators.similarity import best_alias_match
from wattshed.session import checkpoint, run_concurrently

# Registry codes for active status and ownership type.
IS_ACTIVE = "estado_estab = 1"
PUBLIC_OWNERS = (1, 4, 5)
COMMERCIAL_OWNERS = (2, 3)

# Maximum number of values in each list (spellings, communes, regions) of a customer profile.
MAX_LISTED_VALUES = 8

# Candidate pairs are wide rows, so frequent tokens are salted more finely than ordinary hot keys.
PAIRS_PER_SALT = 5000

# Never occurs in a real name. It is added to every school and is the only blocking token for school operators.
_WILDCARD_TOKEN = "'*'"

# Ordered from highest to lowest confidence. The first two count as matched.
CONFIDENCE_CLASSES = ("high", "probable", "review", "none")

OWNERSHIP = f"""CASE
    WHEN cod_depe2 IN ({sql_list(PUBLIC_OWNERS)}) THEN 'public'
    WHEN cod_depe2 IN ({sql_list(COMMERCIAL_OWNERS)}) THEN 'commercial'
    ELSE 'unknown' END"""

# Score thresholds for each confidence class. The first matching rule applies.
_CONFIDENCE = """CASE
    WHEN customer_key IS NULL THEN 'none'
    WHEN NOT educational THEN IF(score >= 0.88, 'review', 'none')
    WHEN higher_education AND score < 0.96 THEN 'review'
    WHEN match_rule = 'exact' THEN 'high'
    WHEN same_place AND score >= 0.93 THEN 'high'
    WHEN same_place AND score >= 0.84 THEN 'probable'
    WHEN score >= 0.74 THEN 'review'
    ELSE 'none' END"""

_NOTE = """CASE
    WHEN higher_education THEN 'higher education'
    WHEN NOT educational AND score >= 0.74 THEN 'not educational'
    ELSE '' END"""


def active_schools(registry: DataFrame) -> DataFrame:
    """Return the active schools with their normalized name (`norm`) and `ownership`."""
    return registry.filter(IS_ACTIVE).withColumns(
        {"norm": names.normalize_name("nom_rbd"), "ownership": expr(OWNERSHIP)}
    )


def with_school_aliases(schools: DataFrame) -> DataFrame:
    """Add `core`, `aliases` and distinctive `tokens`, derived from the `norm` column."""
    return schools.withColumn("core", names.name_core("norm")).withColumns(
        {
            "aliases": names.name_aliases("norm", "core", names.SCHOOL_ABBREVIATIONS),
            "tokens": names.distinctive_tokens("core"),
        }
    )


def customer_sites(sales: DataFrame) -> DataFrame:
    """Aggregate non-null sales by customer spelling and location, and add the normalized `customer_key`."""
    site_totals = sales.groupBy("customer", "billed_name", "region").agg(
        expr("min(year) FILTER (WHERE mwh IS NOT NULL) AS first_year"),
        expr("max(year) FILTER (WHERE mwh IS NOT NULL) AS last_year"),
        expr("count(mwh) AS row_count"),
        expr("sum(mwh) AS total_mwh"),
    )
    site_totals = site_totals.filter("row_count > 0")
    return site_totals.withColumns(
        {
            "customer_key": names.normalize_name("customer"),
            "customer": strip("customer"),
        }
    )


def with_education_flags(customers: DataFrame) -> DataFrame:
    """Add `educational` and `higher_education` flags based on keywords in `customer_key`."""
    return customers.withColumns(
        {
            "educational": names.has_keyword(
                "customer_key", names.EDUCATION_WORDS, names.EDUCATION_PHRASES
            ),
            "higher_education": names.has_keyword(
                "customer_key",
                names.HIGHER_EDUCATION_WORDS,
                names.HIGHER_EDUCATION_PHRASES,
            ),
        }
    )


def with_customer_aliases(customers: DataFrame) -> DataFrame:
    """Add `customer_aliases` and distinctive `customer_tokens`, derived from `customer_key`."""
    alias_cols = {
        "customer_aliases": names.name_aliases("customer_key", "core"),
        "customer_tokens": names.distinctive_tokens("core"),
    }
    return (
        customers.withColumn("core", names.name_core("customer_key"))
        .withColumns(alias_cols)
        .drop("core")
    )


def profile_customers(sites: DataFrame) -> DataFrame:
    """Build one profile row per customer. Lists are capped before aggregation because chains have many sites."""
    list_fields = {
        "spellings": "customer",
        "communes": "billed_name",
        "regions": "region",
    }
    values = (
        sites.unpivot("customer_key", list(list_fields.values()), "field", "value")
        .dropna()
        .distinct()
    )
    top_values = top_n_per_key(
        values, ["customer_key", "field"], ["value"], keep=MAX_LISTED_VALUES
    )
    list_aggs = [
        expr(
            f"array_join(sort_array(collect_list(value) FILTER (WHERE field = '{field}')), ' | ') AS {name}"
        )
        for name, field in list_fields.items()
    ]
    totals = sites.groupBy("customer_key").agg(
        expr("min(first_year) AS first_year"),
        expr("max(last_year) AS last_year"),
        expr("sum(row_count) AS row_count"),
        expr("sum(total_mwh) AS total_mwh"),
        expr("sum(total_mwh) / sum(row_count) AS mean_mwh"),
    )
    name = expr("min(value) FILTER (WHERE field = 'customer') AS name")
    return with_education_flags(
        top_values.groupBy("customer_key")
        .agg(name, *list_aggs)
        .join(totals, "customer_key")
    )


def candidate_pairs(schools: DataFrame, customers: DataFrame) -> DataFrame:
    """Generate unique candidate pairs by token blocking, with the columns of both sides and `shared_tokens`.

    `schools` needs `tokens`, and `customers` needs `customer_tokens` and `educational`. A pair must share a
    token, except that the few school operators are candidates for every school. Frequent tokens are
    salted, never dropped. A pair that shares several tokens is kept only for the smallest one, which
    deduplicates the pairs without shuffling them.
    """
    shared_tokens = "array_intersect(tokens, customer_tokens)"
    token_pairs = salted_join(
        schools.withColumn("token", explode("tokens")),
        customers.filter("NOT educational").withColumn(
            "token", explode("customer_tokens")
        ),
        "token",
        PAIRS_PER_SALT,
    )
    operator_pairs = cross_join_items(
        schools, customers.filter("educational"), "customer_key"
    )
    pairs = (
        token_pairs.filter(f"token = array_min({shared_tokens})")
        .drop("token")
        .unionByName(operator_pairs)
    )
    return pairs.withColumn("shared_tokens", expr(f"size({shared_tokens})"))


def count_candidates(school_names: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the `candidates` that `candidate_pairs` would generate for each `norm`, without materializing the pairs.

    Summing token frequencies counts a customer once per shared token. Only customers sharing at least two tokens
    are joined, to subtract the overcount. Names with the same token set are counted together.
    """
    school_tokens = school_names.selectExpr("norm", "sort_array(tokens) AS tokens")
    school_sets = school_tokens.select("tokens").distinct()
    customer_sets = (
        customers.filter("NOT educational")
        .groupBy(expr("sort_array(customer_tokens) AS theirs"))
        .count()
    )

    def explode_token_pairs(df: DataFrame, tokens_col: str) -> DataFrame:
        exploded = df.selectExpr("*", f"posexplode({tokens_col}) AS (place, first)")
        pair_expr = f"explode(transform(slice({tokens_col}, place + 2, size({tokens_col})), second -> first || ' ' || second))"
        return exploded.selectExpr(*df.columns, f"{pair_expr} AS two_tokens")

    token_freqs = (
        customer_sets.selectExpr("explode(theirs) AS token", "count")
        .groupBy("token")
        .agg(expr("sum(count) AS count"))
    )
    raw_counts = (
        school_sets.withColumn("token", explode("tokens"))
        .join(token_freqs, "token")
        .select("tokens", "count")
    )
    overlaps = salted_join(
        explode_token_pairs(school_sets, "tokens"),
        explode_token_pairs(customer_sets, "theirs"),
        "two_tokens",
    )
    overcounts = overlaps.filter(
        "split_part(two_tokens, ' ', 1) = array_min(array_intersect(tokens, theirs))"
    )
    net_counts = (
        raw_counts.union(overcounts.selectExpr("tokens", "-count"))
        .groupBy("tokens")
        .agg(expr("sum(count) AS sharing"))
    )
    operator_count = customers.agg(expr("count_if(educational)")).scalar()
    school_counts = school_tokens.join(net_counts, "tokens", "left")
    return school_counts.select(
        "norm", (expr("coalesce(sharing, 0)") + operator_count).alias("candidates")
    )


def best_customer_matches(school_names: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the candidate count and the best match's key, score, rule and aliases for each distinct school `norm`."""
    records = school_names.selectExpr(
        "norm AS record",
        "aliases",
        f"array_append(tokens, {_WILDCARD_TOKEN}) AS tokens",
    )
    blocking_tokens = (
        f"IF(educational, array({_WILDCARD_TOKEN}), customer_tokens) AS tokens"
    )
    candidates = customers.selectExpr(
        "customer_key AS candidate", "customer_aliases AS aliases", blocking_tokens
    )
    counts, best_matches = run_concurrently(
        customers.sparkSession,
        lambda: checkpoint(count_candidates(school_names, customers)),
        lambda: best_alias_match(records, candidates),
    )
    best_matches = best_matches.withColumnsRenamed(
        {
            "record": "norm",
            "candidate": "customer_key",
            "alias": "school_alias",
            "candidate_alias": "customer_alias",
        }
    )
    return counts.join(best_matches, "norm", "left").fillna(
        {"score": 0.0, "match_rule": "none"}
    )


def classify_matches(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the customer profile, `same_place`, `confidence`, `matched` and a `note` explaining doubtful matches."""
    customers = profiles.withColumn("customer_place", names.normalize_name("communes"))
    same_place = """coalesce(
        place != '' AND customer_place != ''
        AND (contains(place, customer_place) OR contains(customer_place, place)), false)"""
    return (
        matches.withColumn("place", names.normalize_name("nom_com_rbd"))
        .join(customers, "customer_key", "left")
        .withColumn("same_place", expr(same_place))
        .withColumns({"confidence": expr(_CONFIDENCE), "note": expr(_NOTE)})
        .withColumn("matched", col("confidence").isin(*CONFIDENCE_CLASSES[:2]))
        .drop("place", "customer_place")
    )


def link_evidence(links: DataFrame) -> DataFrame:
    """Select the school, customer and match details needed to manually review each classified link."""
    return links.select(
        "rbd",
        coalesce(strip("nom_rbd"), lit("")).alias("school_name"),
        name_join_key("nom_com_rbd").alias("commune"),
        "ownership",
        col("mat_total").alias("pupils"),
        "confidence",
        "customer_key",
        col("name").alias("customer_name"),
        *(
            "spellings",
            "communes",
            "regions",
            "first_year",
            "last_year",
            "row_count",
            "total_mwh",
            "mean_mwh",
        ),
        *(
            "educational",
            "higher_education",
            "score",
            "match_rule",
            "school_alias",
            "customer_alias",
            "same_place",
        ),
        *("candidates", "note"),
    ).fillna(
        {
            "pupils": 0,
            "row_count": 0,
            "total_mwh": 0.0,
            "educational": False,
            "higher_education": False,
        }
    )


def summarise_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total and unmatched schools and pupils per key. Unmatched schools are probably on regulated tariffs."""
    counts = links.groupBy(*keys).agg(
        expr("count(*) AS schools"),
        expr("count_if(matched) AS matched_schools"),
        expr("count_if(NOT matched) AS unmatched_schools"),
        expr("coalesce(sum(mat_total), 0) AS pupils"),
        expr(
            "coalesce(sum(mat_total) FILTER (WHERE NOT matched), 0) AS unmatched_pupils"
        ),
    )
    return counts.selectExpr(
        "*",
        "unmatched_schools / schools AS unmatched_share",
        "try_divide(unmatched_pupils, pupils) AS unmatched_pupil_share",
    )
