"""Tests for school-to-customer record linkage, checked against a brute-force Python reference."""

import random
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from itertools import product

import pytest

from tests.support import read_report, rows, run_sql, write_source
from wattshed import sql
from wattshed.operators import linkage
from wattshed.plans import schools

CANDIDATE_ALIASES_SQL = """
SELECT rbd, aliases, customer_key, $name_core(customer_key) AS customer_core
FROM school_name_aliases
LEFT JOIN link_candidate_pairs USING (rbd)
"""


def similarity(a: str, b: str) -> tuple[float, str]:
    if a == b:
        return 1.0, "exact"
    tokens_a = set(a.split())
    tokens_b = set(b.split())
    text_pairs = [(a, b), (" ".join(sorted(tokens_a)), " ".join(sorted(tokens_b)))]
    scores = [
        SequenceMatcher(None, *pair, autojunk=False).ratio() for pair in text_pairs
    ]
    overlap = len(tokens_a & tokens_b)
    score = max(
        *scores,
        2 * overlap / (len(tokens_a) + len(tokens_b)),
        0.96 * overlap / min(len(tokens_a), len(tokens_b))
    )
    return (min(score, 0.97), "contains") if a in b or b in a else (score, "fuzzy")


def brute_force_matches(data_dir: str) -> list[tuple]:
    counts = Counter()
    scored_pairs = defaultdict(list)
    for pair in run_sql(
        data_dir, sql.build_standalone_query(CANDIDATE_ALIASES_SQL)
    ).to_pylist():
        rbd, aliases, key, core = pair.values()
        counts[rbd] += key is not None
        for a, b in product(aliases.split("|"), {key or "", core}):
            if len(a) >= 4 and len(b) >= 4:
                score, rule = similarity(a, b)
                scored_pairs[rbd] += [(-round(score, 9), key, a, b, rule)] * (score > 0)
    best = {
        rbd: min(scored_pairs[rbd], default=(0, None, "", "", "none")) for rbd in counts
    }
    return [
        (rbd, counts[rbd], best[rbd][1], pytest.approx(-best[rbd][0]), best[rbd][4])
        for rbd in sorted(counts)
    ]


def test_best_match_equals_brute_force_on_sample_data(spark, data_dir):
    assert rows(schools.best_customer_match(spark, data_dir)) == brute_force_matches(
        data_dir
    )


@pytest.mark.parametrize(
    "company_kinds", [["Minera", "Colegio", "Comercial"], ["Minera", "Comercial"]]
)
def test_best_match_with_duplicate_short_long_and_missing_names(
    spark, tmp_path, company_kinds
):
    rng = random.Random(5)
    words = [
        "Andes",
        "Andino",
        "Santa",
        "Rosa",
        "Rosal",
        "Norte",
        "Sol",
        "Valle",
        "Calle",
        "Ñandú",
    ]

    def generate_name(prefixes: list[str]) -> str:
        return " ".join(
            [rng.choice(prefixes), *rng.choices(words, k=rng.randint(1, 3))]
        )

    names = [generate_name(["Esc.", "L.", "Colegio"]) for _ in range(60)] + [
        "Colegio Andes"
    ] * 30
    names += [None, "", "L. 1", "Zzzz", " ".join(rng.choices(words, k=60))]
    write_source(
        tmp_path,
        "school_registry",
        [(n, "2025", name, 1, "X", 1, 1, 10) for n, name in enumerate(names)],
    )
    companies = [generate_name(company_kinds) + " S.A." for _ in range(40)] + [
        None,
        "S.A.",
        names[-1] + " Minera",
    ]
    write_source(
        tmp_path,
        "contract_sales",
        [(2020, 1, name, "N", "X", "a", "b", "1") for name in companies],
    )
    write_source(tmp_path, "region_layer", [])
    assert rows(
        schools.best_customer_match(spark, str(tmp_path))
    ) == brute_force_matches(str(tmp_path))


def test_first_matching_rule_sets_confidence_class(frame):
    profiles = frame(
        [
            ("firm", False, False, "OREL"),
            ("school", True, False, "ALTO | RÍO OREL"),
            ("college", True, True, "OREL"),
        ],
        "customer_key string, educational boolean, higher_education boolean, communes string",
    )
    cases = {
        (None, 0.0, "none", "Orel"): "none",
        ("firm", 1.0, "exact", "Orel"): "review",
        ("firm", 0.87, "fuzzy", "Orel"): "none",
        ("college", 0.95, "fuzzy", "Orel"): "review",
        ("college", 0.96, "fuzzy", "Orel"): "high",
        ("school", 1.0, "exact", None): "high",
        ("school", 0.93, "fuzzy", "Rio Orel"): "high",
        ("school", 0.84, "fuzzy", "El Alto"): "probable",
        ("school", 0.97, "contains", "La"): "review",
        ("school", 0.73, "fuzzy", "Orel"): "none",
    }
    matches = frame(
        cases,
        "customer_key string, score double, match_rule string, nom_com_rbd string",
    )
    classified = rows(
        linkage.classify_matches(matches, profiles),
        *matches.columns,
        "confidence",
        "matched"
    )
    assert {row[:4]: row[4:] for row in classified} == {
        k: (v, v in ("high", "probable")) for k, v in cases.items()
    }


def test_reports_list_each_school_once_and_match_summary(spark, data_dir, tmp_path):
    links = schools.link_schools_to_customers(spark, data_dir, str(tmp_path)).toPandas()
    reports = [
        read_report(tmp_path, name)
        for name in ("matched_schools", "schools_to_review", "unmatched_schools")
    ]
    assert sorted(rbd for report in reports for rbd in report.rbd) == sorted(links.rbd)
    for report in reports:
        sort_keys = [
            (linkage.CONFIDENCE_CLASSES.index(c), -score)
            for c, score in zip(report.confidence, report.score)
        ]
        assert sort_keys == sorted(sort_keys)
    class_counts = read_report(tmp_path, "school_confidence_classes")
    assert (
        dict(zip(class_counts.code, class_counts.row_count))
        == links.confidence.value_counts().to_dict()
    )

    registry = (
        run_sql(data_dir, "SELECT rbd, mat_total FROM school_registry")
        .to_pandas()
        .merge(links)
    )
    summary = schools.school_linkage_summary(spark, data_dir, str(tmp_path)).toPandas()
    assert (summary.schools.sum(), summary.matched_schools.sum()) == (
        len(links),
        links.matched.sum(),
    )
    assert summary.unmatched_pupils.sum() == registry.mat_total[~registry.matched].sum()
    assert len(read_report(tmp_path, "school_linkage_summary")) == len(summary)


def test_link_evidence_includes_customer_aliases_and_review_note(spark, tmp_path):
    names = [
        " Colegio Alborada ",
        "Liceo Minero Quebrada",
        "Escuela Universidad Boreal",
        None,
    ]
    registry = [
        (n, "2025", name, 1, "Órel", 3, 1, 10 * n or None)
        for n, name in enumerate(names)
    ]
    sales = [
        (2019, "Colegio Alborada", "Orel", "1,5"),
        (2021, "COLEGIO ALBORADA", "Sur", "2,5"),
        (2020, "Minero Quebrada S.A.", "Sur", "9"),
        (2020, "Universidad Boreal", "Sur", "7"),
    ]
    write_source(tmp_path, "school_registry", registry)
    write_source(
        tmp_path,
        "contract_sales",
        [
            (y, 1, name, "Norte", commune, "a", "b", mwh)
            for y, name, commune, mwh in sales
        ],
    )
    evidence = schools.school_link_evidence(spark, str(tmp_path), str(tmp_path))
    exact, firm, college, unnamed = evidence.orderBy("rbd").collect()
    assert exact[:6] == (0, "Colegio Alborada", "OREL", "commercial", 0, "high")
    assert exact[7:10] == (
        "COLEGIO ALBORADA",
        "COLEGIO ALBORADA | Colegio Alborada",
        "OREL | SUR",
    )
    assert exact[11:20] == (2019, 2021, 2, 4, 2, True, False, 1, "exact") and exact[
        22:
    ] == (True, 1, "")
    assert exact.school_alias == exact.customer_alias
    assert (firm.note, firm.candidates, firm.total_mwh, college.note) == (
        "not educational",
        2,
        9,
        "higher education",
    )
    assert unnamed[1:6] == ("", "OREL", "commercial", 30, "none") and set(
        unnamed[6:13]
    ) == {None}
    assert unnamed[13:] == (
        0,
        0,
        None,
        False,
        False,
        0,
        "none",
        None,
        None,
        False,
        1,
        "",
    )
    review = read_report(tmp_path, "schools_to_review")
    assert (
        list(review.columns) == evidence.columns
        and "Minero Quebrada S.A." in review.customer_name.tolist()
    )


def test_registry_counts_are_checked_against_expected_counts(spark, tmp_path):
    write_source(
        tmp_path,
        "school_registry",
        [(n, "2025", "x", 1, "X", 1 + n % 2, 1, 1) for n in range(5)],
    )
    results = schools.check_registry_counts(
        spark, str(tmp_path), {"cod_depe2": {1: 3, 4: 1}}
    )
    assert rows(results, "code", "observed", "passed") == [(1, 3, True), (4, 0, False)]
