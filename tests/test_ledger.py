"""Tests for gap filling, donor imputation, overrides and trend projection, using hand-computed examples."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import link_sources, month, read_report, rows, run_sql, write_source
from wattshed import sql
from wattshed.domain import sector_columns
from wattshed.operators import donors, gaps, trends
from wattshed.operators.joins import upsert_rows
from wattshed.operators.overrides import apply_overrides
from wattshed.plans.balance import project_balance, resolve_region_shares
from wattshed.plans.ledger import project_commune_ledger

WIDE_SCHEMA = (
    "month date, region string, billed_name string, commune string, "
    + ", ".join(f"{column} double" for column in (*sector_columns("mwh"), "total_mwh"))
)
LONG_SCHEMA = "commune string, month date, sector string, region string, mwh double"
RULES_SCHEMA = "commune string, action string, sector string, first_month date, last_month date, months_back int, region string"


def billed(commune, region, year, mwh_by_month):
    return [
        (month(year, m), region, commune, commune, mwh, 0, 0, 0, 0, mwh)
        for m, mwh in mwh_by_month.items()
    ]


@pytest.fixture(scope="module")
def filled(frame):
    ledger = [
        *billed("DONOR", "NORTH", 2018, {m: 10 * m for m in range(1, 13)}),
        *billed("DONOR", "NORTH", 2019, {1: 20, 2: 40, 12: 240}),
        *billed("DONOR", "WEST", 2019, {1: 999}),
        *billed("DONOR", "WEST", 2021, {1: 5}),
        *billed("SEASONAL", "SOUTH", 2020, {1: 10, 3: 20}),
        *billed("PEER", "SOUTH", 2020, {1: 90, 2: 100, 3: 130, 4: 650}),
        *billed("ALONE", "EAST", 2020, {11: 10}),
        *billed("ALONE", "EAST", 2021, {2: 40}),
    ]
    return {
        row[:3]: row[3:] for row in rows(gaps.fill_gaps(frame(ledger, WIDE_SCHEMA)))
    }


@pytest.mark.parametrize(
    "commune, when, sector, region, mwh, method",
    [
        ("DONOR", month(2019, 1), "R", "NORTH", 20, "observed"),
        ("DONOR", month(2021, 1), "R", "NORTH", 5, "observed"),
        ("DONOR", month(2019, 3), "R", "NORTH", 60, "scaled"),
        ("DONOR", month(2020, 5), "R", "NORTH", 50, "copied"),
        ("DONOR", month(2019, 3), "T", "NORTH", 0, "linear"),
        ("SEASONAL", month(2020, 2), "R", "SOUTH", 12, "profile"),
        ("ALONE", month(2021, 1), "R", "EAST", 30, "linear"),
    ],
)
def test_gap_fill_methods(filled, commune, when, sector, region, mwh, method):
    assert filled[commune, when, sector] == (region, pytest.approx(mwh), method)


def test_gap_fill_adds_no_months_outside_observed_range(filled):
    assert len(filled) == 5 * (37 + 3 + 4 + 4)


def test_interpolation_uses_nearest_value_at_edges(frame):
    series_df = frame(
        [("a", n, v) for n, v in enumerate([None, 10, None, None, 40, None])],
        "k string, n int, v double",
    )
    assert [
        v for _, _, v in rows(gaps.interpolate_linear(series_df, ["k"], "n", "v"))
    ] == [10, 10, 20, 30, 40, 40]


def test_estimate_weights_density_by_inverse_distance_over_available_donors(frame):
    schema = "commune string, region string, area_km2 double, donor string, donor_area_km2 double, distance_m double"
    links_df = frame(
        [
            ("X", "N", 5, "A", 1, 999),
            ("X", "N", 5, "B", 2, 1999),
            ("X", "N", 5, "C", 1, 3999),
        ],
        schema,
    )
    ledger = [
        (donor, month(2020, 1), "R", "N", mwh)
        for donor, mwh in {"A": 7, "B": 28, "C": 28}.items()
    ]
    estimates_df = donors.estimate_from_donors(
        links_df, frame([*ledger, ("B", month(2020, 2), "R", "N", 4)], LONG_SCHEMA)
    )
    assert rows(estimates_df, "donors", "mwh") == [
        (1, pytest.approx(10)),
        (3, pytest.approx(60)),
    ]


def test_upserting_estimates_is_idempotent(frame):
    target_df = frame(
        [("X", month(2021, 7), "R", "N", 1, "billed")], LONG_SCHEMA + ", origin string"
    )
    estimates_df = frame(
        [("X", month(2021, m), "R", "S", 2) for m in (7, 8)], LONG_SCHEMA
    )
    first_df = upsert_rows(
        target_df, donors.with_change_type(estimates_df, target_df), donors.LEDGER_KEY
    )
    second_df = upsert_rows(
        first_df, donors.with_change_type(estimates_df, first_df), donors.LEDGER_KEY
    )
    assert [row[-1] for row in rows(first_df)] == ["updated", "inserted"]
    assert rows(second_df) == rows(first_df)


def test_overlapping_overrides_neither_add_nor_drop_rows(frame):
    ledger_df = frame(
        [("X", month(2021, m), s, "OLD", m) for m in (1, 7, 8) for s in "IR"],
        LONG_SCHEMA,
    )
    month_range = (month(2021, 7), month(2021, 12))
    rules = [
        ("X", "blank", "R", *month_range, None, None),
        ("X", "blank", "R", *month_range, None, None),
        ("X", "copy", "R", *month_range, 6, None),
        ("X", "copy", "I", *month_range, 6, None),
        ("X", "move", None, None, None, None, "NEW"),
        ("ELSEWHERE", "move", None, None, None, None, "FAR"),
    ]
    corrected_df = apply_overrides(ledger_df, frame(rules, RULES_SCHEMA))
    assert [row[2:] for row in rows(corrected_df)] == [
        ("I", "NEW", 1.0, "none", True, 2.0),
        ("R", "NEW", 1.0, "none", True, 2.0),
        ("I", "NEW", 1.0, "copied", True, 1.0),
        ("R", "NEW", None, "blanked", True, 1.0),
        ("I", "NEW", 8.0, "none", True, 8.0),
        ("R", "NEW", None, "blanked", True, 8.0),
    ]


def test_unknown_override_action_raises(frame):
    ledger_df = frame([("X", month(2021, 1), "R", "N", 1)], LONG_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="Unknown ledger correction: erase"):
        apply_overrides(
            ledger_df,
            frame([("X", "erase", None, None, None, None, None)], RULES_SCHEMA),
        ).collect()


def test_projection_applies_corrections_from_data_dir(spark, data_dir, tmp_path):
    baseline = (
        run_sql(data_dir, sql.build_job_sql("project_commune_ledger"))
        .to_pandas()
        .set_index(["commune", "month"])
    )
    commune = baseline.mwh_r.idxmax()[0]
    write_source(
        tmp_path,
        "ledger_corrections",
        [(commune, "blank", "R", month(2018, 1), month(2021, 12), None, None)],
    )
    corrected = project_commune_ledger(
        spark, link_sources(data_dir, tmp_path)
    ).toPandas()
    diff = (
        corrected.set_index(["commune", "month"])[sector_columns("mwh")]
        - baseline[sector_columns("mwh")]
    )
    assert diff.abs().sum().sum() == pytest.approx(baseline.mwh_r[commune].sum())


def test_trends_clip_at_zero_carry_single_year_forward_and_skip_nulls(frame):
    series = {
        "up": [10, 20, 30],
        "down": [30, 20, 10],
        "once": [7],
        "blanked": [10, None, 30],
        "known": [0] * 4 + [9],
    }
    history = [
        (name, 2018 + n, value)
        for name, values in series.items()
        for n, value in enumerate(values)
    ]
    extended_df = trends.add_missing_years(
        frame(history, "k string, year int, v double"), ["k"], ["v"], [2022]
    )
    assert rows(extended_df.where("year = 2022"), "k", "v", "projected") == [
        ("blanked", pytest.approx(50), True),
        ("down", 0, True),
        ("known", 9, False),
        ("once", 7, True),
        ("up", pytest.approx(50), True),
    ]


def test_region_shares_are_projected_without_fallback_to_other_regions(
    spark, frame, data_dir, tmp_path
):
    regions_df = spark.read.parquet(f"{data_dir}/region_layer.parquet")
    expected = min(
        project_balance(spark, data_dir)
        .where("year = 2025")
        .join(regions_df, "region_code")
        .collect()
    )
    requests_df = frame(
        [(expected.region, 2025), ("NOWHERE", 2025)] * 2, "region string, year int"
    )
    (actual,) = resolve_region_shares(
        spark, data_dir, str(tmp_path), requests_df
    ).collect()
    assert actual.projected and actual.share_i == pytest.approx(expected.share_i)
    assert read_report(tmp_path, "unanswered_region_requests").region.tolist() == [
        "NOWHERE"
    ]


def test_backtest_forecasts_use_only_prior_years(frame):
    history_df = frame(
        [("a", 2018, 10), ("a", 2019, 20), ("a", 2021, 9), ("b", 2019, 5)],
        "k string, year int, v double",
    )
    forecasts_df = trends.backtest_trends(history_df, ["k"], ["v"])
    assert rows(forecasts_df) == [
        ("a", 2019, 10),
        ("a", 2021, pytest.approx(40)),
        ("b", 2021, 5),
    ]


def test_all_null_month_is_projected_as_zero(frame):
    ledger_df = frame(
        [("X", month(2021, 7), "R", "N", None), ("X", month(2021, 8), "R", "N", 4)],
        LONG_SCHEMA,
    )
    projected_df = trends.project_months(ledger_df, "commune", [2024])
    assert rows(projected_df, "month", "total_mwh") == [
        (month(2024, 7), 0),
        (month(2024, 8), 4),
    ]
