"""Tests for source audits, using data with injected defects."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    hour,
    read_report,
    rows,
    run_sql,
    write_source,
)
from wattshed import sql
from wattshed.operators.quality import DataQualityError, find_missing_members
from wattshed.plans import audits, reconciliation


@pytest.fixture(scope="module")
def flawed(spark, tmp_path_factory):
    """Write sources with known defects.

    2019 is complete, 2020 is missing three hours, 2021 has a duplicate hour and 2022 has only its second hour.
    """
    source_dir = tmp_path_factory.mktemp("flawed")
    missing_hours = {hour(n, "2020-02-29 23:00") for n in range(3)}
    hours = [
        ts
        for n in range(2 * 8760 + 8784)
        if (ts := hour(n, "2019-01-01")) not in missing_hours
    ]
    hours += [hour(0, "2021-09-05"), hour(1, "2022-01-01")]
    write_source(
        source_dir,
        "system_demand",
        [(ts, 10.0, None if ts.year == 2022 else 1.0) for ts in hours],
    )
    readings = [
        (1, ts, " órel" if n % 2 else "OREL", 1.0) for n, ts in enumerate(hours)
    ]
    write_source(
        source_dir,
        "commune_demand",
        [*readings, (2, hours[0], None, -4.0), (3, hours[5], "Sur", None)],
    )
    balance = [
        (2018, "N", "Industrial", 50.0),
        (2019, "N", "Industrial", 50.0),
        (2020, "N", "Industrial", 1000.0),
    ]
    write_source(source_dir, "energy_balance", [*balance, (2020, "S", "Otro", None)])
    write_source(
        source_dir,
        "region_layer",
        [(1, "NORTE", "N", True, []), (2, "SIN CÓDIGO", None, True, [])],
    )
    return str(source_dir)


def test_only_years_complete_in_every_source_are_comparable(spark, flawed, tmp_path):
    audit_df = reconciliation.audit_sources(spark, flawed, str(tmp_path))
    assert rows(
        audit_df, "year", "system_status", "panel_status", "sources", "comparable"
    ) == [
        (2018, None, None, 1, False),
        (2019, "Complete", "Complete", 3, True),
        (2020, "Incomplete", "Incomplete", 3, False),
        (2021, "Incomplete", "Complete", 2, False),
        (2022, "Partial", "Partial", 2, False),
    ]
    defects = read_report(tmp_path, "source_defects").query(
        "source == 'commune_demand'"
    )
    assert dict(zip(defects.rule, defects.violations)) == {
        "null_value": 2,
        "negative_value": 1,
        "repeated_key": 1,
    }


def test_gaps_span_midnight_but_split_at_year_boundary(spark, flawed):
    gaps_df = audits.missing_hours(spark, flawed)
    assert rows(gaps_df.filter("level = 'nation'"), "gap_start", "hours") == [
        (hour(23, "2020-02-29"), 3),
        (hour(0, "2022-01-01"), 1),
        (hour(2, "2022-01-01"), 8758),
    ]
    assert_same_rows(gaps_df, run_sql(flawed, sql.build_job_sql("missing_hours")))


def test_outlier_thresholds_are_inclusive(spark, flawed):
    assert rows(audits.balance_outliers(spark, flawed), "year", "ratio") == [
        (2020, 20.0)
    ]
    assert [
        row.year for row in audits.largest_balance_records(spark, flawed, 2).collect()
    ] == [2020, 2018]


def test_reports_requested_sectors_and_regions_missing_from_balance(
    spark, flawed, tmp_path
):
    reconciliation.balance_subsets_vs_system(spark, flawed, str(tmp_path))
    assert dict(read_report(tmp_path, "absent_from_balance").values) == {
        "sector": "Transporte",
        "region": "SIN CÓDIGO",
    }


@pytest.mark.parametrize(
    "match, absent", [("exact", 3), ("folded", 2), ("substring", 1)]
)
def test_find_missing_members_match_modes(frame, match, absent):
    regions_df = frame(
        [("Norte",), (" sur ",), ("Isla Grande",), (None,)], "region string"
    )
    missing_df = find_missing_members(
        regions_df, "region", ["Norte", "Sur", "Isla", "Este"], match
    )
    assert rows(missing_df) == [("Este",), ("Isla",), ("Sur",)][:absent]


def test_strict_mode_fails_on_violations(spark, data_dir):
    with pytest.raises(DataQualityError, match="obeys its rules"):
        audits.check_source_contracts(spark, data_dir, strict=True)


def test_approximate_counts_and_percentiles_are_within_tolerance(spark, tmp_path):
    values = np.random.default_rng(2).lognormal(size=40_000)
    readings = [
        (n % 30_000, hour(n % 700), " " * (n % 7) + f"c{n % 900}", v)
        for n, v in enumerate(values)
    ]
    write_source(
        tmp_path, "commune_demand", [*readings, (1, hour(0, "2024-02-01"), None, None)]
    )
    january, february = (
        audits.approx_panel_profile(spark, str(tmp_path)).orderBy("month").collect()
    )
    assert january[1:3] == (40_000, 0)
    assert january[3:6] == pytest.approx((30_000, 900, 700), rel=0.03)
    ranks = [
        (values <= percentile).mean()
        for percentile in (january.p50_mwh, january.p99_mwh)
    ]
    assert ranks == pytest.approx([0.5, 0.99], abs=2e-3)
    assert february[1:] == (1, 1, 1, 0, 1, None, None)
