"""Tests for jobs on a minimal synthetic country, with all expected values calculated by hand."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    make_box_ring,
    hour,
    read_json_report,
    read_report,
    rows,
    write_source,
)
from wattshed.operators import evaluation, trends
from wattshed.plans import (
    audits,
    backtest,
    balance,
    demand,
    features,
    ledger,
    parameters,
    reconciliation,
    validation,
)

MONDAY = "2021-01-04"


def close(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def write_country_sources(folder: Path, **overrides: list[tuple]) -> str:
    """Write the test sources, with ten hours of weather data.

    OREL is metered and billed, LAGO is only metered, VALE is neither, and FUERA is missing from the commune layer.
    """
    geometry = [[make_box_ring(-70.01, -33.01, -69.99, -32.99)]]
    readings = {
        "Órel": {7: 10, 8: 30, 12: 20},
        "Lago": {7: 60, 8: 80, 9: 100},
        None: {7: 100},
        "Fuera": {-999: 5},
    }
    billed_kwh = {"Residencial": 60_000, "No Residencial": 20_000}
    balance_gwh = [
        ("N", "Residencial", 0.03),
        ("N", "Industrial", 0.02),
        ("S", "Industrial", 0.2),
    ]
    # The model predicts the load shape as share_r + 0.5 * is_holiday.
    linear_layer = {"activation": "linear", "weights": [[1.0, 0.5]], "bias": [0.0]}
    tables = {
        "weather_grid": [
            (hour(n, MONDAY), -33.0, -70.0, 283.15 + n) for n in range(10)
        ],
        "region_layer": [
            (1, "NORTE", "N", True, geometry),
            (2, "SUR", "S", True, geometry),
        ],
        "commune_layer": [
            (1, "OREL", "NORTE", geometry),
            (2, "VALE", "NORTE", geometry),
            (3, "LAGO", "SUR", geometry),
        ],
        "urban_layer": [(1, "VALE", "NORTE", geometry)],
        "commune_demand": [
            (1, hour(n, MONDAY), name, mwh)
            for name in readings
            for n, mwh in readings[name].items()
        ],
        "system_demand": [],
        "tariff_billing": [
            (2021, 1, "Norte", "Orel", *entry) for entry in billed_kwh.items()
        ],
        "contract_sales": [],
        "energy_balance": [(2021, *entry) for entry in balance_gwh],
        "public_holidays": [(date.fromisoformat(MONDAY), "S", "Fiesta")] * 2,
        "shape_model": [
            ("line", ["share_r", "is_holiday"], [0.0] * 8, [1.0] * 8, [linear_layer])
        ],
    }
    for name, records in (tables | overrides).items():
        write_source(folder, name, records)
    return str(folder)


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    return write_country_sources(tmp_path_factory.mktemp("worked"))


def write_flat_demand_sources(folder: Path, mwh_in_2021: float) -> str:
    """Write the test sources with a flat load shape.

    OREL is billed 1 MWh per hour. NORTE's energy balance grows from 1 MWh per hour in 2019 to 2 in 2020.
    """
    zero_layer = {"activation": "linear", "weights": [[0.0]], "bias": [0.0]}
    return write_country_sources(
        folder,
        tariff_billing=[(2021, 1, "Norte", "Orel", "Residencial", 8_760_000)],
        energy_balance=[
            (2019 + n, "N", "Residencial", 8.76 * mwh)
            for n, mwh in enumerate([1, 2, mwh_in_2021])
        ],
        shape_model=[("flat", ["share_r"], [0.0] * 8, [1.0] * 8, [zero_layer])],
    )


def test_feature_assembly_reports_dropped_hours_and_applies_regional_holidays(
    spark, country, tmp_path
):
    features_df = features.assemble_features(spark, country, str(tmp_path))
    assert rows(features_df, "zone", "target", "is_holiday", "is_working_day") == [
        *((zone, target, 0, 1) for zone in ("NORTE", "OREL") for target in (-1, 1)),
        *(("SUR", target, 1, 0) for target in (-1, 0, 1)),
    ]
    # Five zones have ten hours of weather each, and three zones also have a metered hour with no weather data.
    missing_counts = {
        "without_temperatures": 38,
        "without_demand": 40,
        "without_shares": 21,
        "without_parameters": 10,
    }
    assert read_json_report(tmp_path, "lost_feature_hours") == [
        {"hours": 53, "incomplete": 46, **missing_counts}
    ]


def test_excluding_a_sector_reduces_mean_and_stddev_by_its_share(
    spark, country, tmp_path
):
    columns = ["mu", "sigma", "mu_without_r", "sigma_without_r", "mu_without_i"]
    regions_df = parameters.region_scaling_parameters(spark, country, str(tmp_path))
    assert rows(regions_df, *columns) == close((20, 10, 8, 4, 12), (80, 20, 80, 20, 0))
    communes_df = parameters.commune_scaling_parameters(spark, country, str(tmp_path))
    assert rows(communes_df, *columns) == close(
        (5, 1e-6, 5, 1e-6, 5), (20, 10, 5, 2.5, 20), (80, 20, 80, 20, 80)
    )
    assert sorted(read_report(tmp_path, "commune_scaling_parameters").mu_without_c) == [
        5,
        17.5,
        80,
    ]


def test_power_law_exponent_is_half_when_load_quadruples_and_stddev_doubles(
    spark, country
):
    assert rows(demand.fit_deviation_power_law(spark, country)) == close(
        (2, 1, 2, 5**0.5, 0.5, 1)
    )


def test_zone_and_sector_shares_from_ledger_and_energy_balance(spark, country):
    assert [
        row[2:] for row in rows(ledger.commune_monthly_shares(spark, country))
    ] == close((80, 400, 0.2, 0, 0.75, 0.125, 0.125, 0))
    published_df = balance.project_balance(spark, country).where("NOT projected")
    assert rows(published_df, "zone_share", "share_r", "share_i") == close(
        (0.2, 0.6, 0.4), (0.8, 0, 1)
    )


def test_annual_rollup_and_reconciliation(spark, country):
    totals = rows(
        demand.annual_demand_rollup(spark, country),
        "zone",
        "total_gwh",
        "communes",
        "hours",
    )
    assert totals[:3] == close(
        ("ALL", 0.3, 2, 4), ("LAGO", 0.24, 1, 3), ("NORTE", 0.06, 1, 3)
    )
    assert rows(reconciliation.billed_vs_metered(spark, country)) == close(
        ("FUERA", 2020, None, 5, None, None),
        ("LAGO", 2021, None, 240, None, None),
        ("OREL", 2021, 80, 60, 20, 100 / 3),
    )
    assert rows(reconciliation.metered_vs_balance(spark, country)) == close(
        ("N", 2021, 6e-5, 5e-5, 20), ("S", 2021, 24e-5, 2e-4, 20)
    )


def test_source_coverage_year_presence_and_profile_audits(spark, country):
    assert rows(audits.commune_source_coverage(spark, country)) == [
        ("FUERA", None, False, False, False, True, False),
        ("LAGO", "SUR", True, True, False, True, False),
        ("OREL", "NORTE", True, True, False, True, True),
        ("VALE", "NORTE", True, True, True, False, False),
    ]
    missing_years = rows(
        audits.commune_year_presence(spark, country), "commune", "years_absent"
    )
    assert missing_years == [("FUERA", "2021"), ("LAGO", "2020"), ("OREL", "2020")]
    profile_df = audits.hourly_source_profile(spark, country).drop(
        "source", "first_ts", "last_ts"
    )
    assert rows(profile_df) == close(
        ("demanda_mwh", 8, 5, 0, 5, 100), ("t2m", 10, 10, 0, 283.15, 292.15)
    )


def test_backtest_error_metrics_and_scenario_deltas(spark, country, tmp_path):
    errors_df = backtest.backtest_zone_errors(spark, country).where("zone = 'OREL'")
    assert rows(errors_df, "hours", "mae", "rmse", "bias", "nrmse") == close(
        (2, 10, 12.5, 7.5, 0.625)
    )
    assert rows(backtest.three_way_validation(spark, country)) == close(
        *((region, 5e-5, 4e-5, 5.5e-5, 20, 10) for region in ("ALL", "NORTE"))
    )
    deltas_df = backtest.scenario_delta(spark, country, str(tmp_path))
    assert (
        rows(deltas_df, "predicted_mwh", "delta_r", "delta_i") == [(27.5, -2.5, 0)] * 2
    )


def test_backtest_sector_breakdown_and_commune_error_layer(spark, country, tmp_path):
    """OREL's prediction is 5 MWh without the residential sector, and 17.5 + 8.75 * 0.75 without either other sector."""
    series_df = backtest.backtest_sector_series(spark, country)
    assert rows(
        series_df, "zone", "actual_mwh", "predicted_mwh", "mwh_r", "mwh_c", "mwh_i"
    ) == [
        (zone, actual, 27.5, 22.5, 3.4375, 0)
        for zone in ("ALL", "NORTE")
        for actual in (10, 30)
    ]
    # NORTE's prediction for each of the two hours is 26 MWh total, 18 residential and 10.4 industrial.
    errors = dict(
        rows(
            backtest.backtest_sector_ape(spark, country).where("region = 'NORTE'"),
            "sector",
            "ape_pct",
        )
    )
    assert errors == pytest.approx(
        {"Total": 4, "R": 20, "I": 4, "C": None, "P": None, "T": None}
    )
    layer = rows(
        backtest.commune_error_layer(spark, country, str(tmp_path)),
        "commune",
        "mae",
        "rmse",
        "points",
    )
    assert layer == [
        ("LAGO", None, None, 5),
        ("OREL", 10, 12.5, 5),
        ("VALE", None, None, 5),
    ]


def test_billed_totals_match_across_zone_levels(spark, country):
    totals = rows(
        ledger.ledger_annual_totals(spark, country),
        "zone",
        "year",
        "total_gwh",
        "gwh_r",
        "gwh_c",
        "gwh_i",
    )
    assert totals == close(
        *((zone, 2021, 0.08, 0.06, 0.01, 0) for zone in ("ALL", "NORTE", "OREL"))
    )


@pytest.mark.parametrize("withheld, error", [(4, 25), (2, 50)])
def test_holdout_balance_affects_error_but_does_not_leak_into_forecast(
    spark, tmp_path, withheld, error
):
    result_df = validation.holdout_balance_validation(
        spark, write_flat_demand_sources(tmp_path, withheld)
    ).where("sector = 'Total'")
    columns = [
        "region",
        "year",
        "hours",
        "forecast_gwh",
        "model_mean_mwh",
        "balance_mean_mwh",
        "ape_pct",
    ]
    assert rows(result_df, *columns) == close(
        ("NORTE", 2021, 3, 26.28, 3, withheld, error)
    )


def test_billed_and_imputed_communes_sum_to_half_of_regional_demand(spark, tmp_path):
    reconciled_df = validation.reconcile_reconstructions(
        spark, write_flat_demand_sources(tmp_path, 4), [2021]
    )
    columns = [
        "region",
        "communes",
        "commune_gwh",
        "reference_gwh",
        "common_hours",
        "bias",
        "mae",
    ]
    assert rows(reconciled_df.where("sector = 'Total'"), *columns) == close(
        ("NORTE", 2, 0.02, 35.04, 10, -2, 2), ("SUR", 1, 0.01, None, 0, None, None)
    )


def test_single_billed_month_fails_only_twelve_months_invariant(spark, country):
    checks_df = ledger.check_projection_invariants(spark, country)
    assert rows(checks_df.where("NOT passed")) == [
        ("years_have_twelve_months", 6, 6, False)
    ]


def test_years_are_clamped_to_historical_range(frame):
    hours_df = frame(
        [(hour(0, f"{year}-06-01"),) for year in (2016, 2019, 2030)], "ts timestamp_ntz"
    )
    clamped_df = trends.with_clamped_year(
        hours_df, frame([(2018,), (2021,)], "year int"), "held"
    )
    assert rows(clamped_df, "held") == [(2018,), (2019,), (2021,)]


def test_rankings_break_ties_by_name_and_by_year(frame):
    records = [("b", 2020, 3), ("a", 2019, 3), ("c", 2021, -5), ("d", 2022, None)]
    df = frame(records, "zone string, year int, v double")
    ranked = rows(
        evaluation.top_and_bottom_k(df, "v", "zone", 2), "side", "place", "zone"
    )
    assert ranked == [
        ("best", 1, "c"),
        ("best", 2, "a"),
        ("worst", 1, "a"),
        ("worst", 2, "b"),
    ]
    extremes = rows(
        evaluation.extreme_years(df, ["v"], ["zone"]), "extreme", "year", "gap"
    )
    assert extremes == [
        ("largest", 2019, 3),
        ("largest_absolute", 2021, -5),
        ("smallest", 2021, -5),
    ]
