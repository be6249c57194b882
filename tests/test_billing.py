"""Tests for sector classification and the billing ledger, using handwritten feeds."""

import pytest

from tests.support import hour, month, read_json_report, read_report, rows, write_source
from wattshed.operators.billing import with_customer_sector
from wattshed.plans import billing


def test_sector_precedence_is_name_then_subsector_then_declared_sector(frame):
    cases = {
        ("Clinica Metropolitana", "comercial", "x"): "T",
        ("Mall Salud", "Minero", "x"): "P",
        ("Clínica Sur", "Minero", "x"): "I",
        ("Acme", " Comercial\t", "INDUSTRIAS VARIAS"): "I",
        ("Acme", "Comercial y otros", "industrias varias"): "C",
        ("Acme", "Transporte", None): "C",
        ("Acme", "Transporte", "Terrestre"): "T",
        (None, "Servicios de transporte", "x"): "P",
        (None, None, None): "Other",
    }
    customers_df = frame(
        cases, "customer string, economic_sector string, subsector string"
    )
    assert {
        row[:3]: row[3] for row in rows(with_customer_sector(customers_df))
    } == cases


def test_ledger_nets_credits_first_and_reports_excluded_energy(spark, tmp_path):
    location = ("Región de Orel", "Puerto Balbidargo")
    write_source(
        tmp_path,
        "commune_demand",
        [(1, hour(0), "Balbidargo Puerto", 1.0), (2, hour(0), None, 1.0)],
    )
    tariff_records = [
        (2020, 1, *location, "Residencial", 1000.0),
        (2020, 1, *location, "Residencial", -4000.0),
        (2020, 1, *location, "Residencial", None),
        (2020, 1, *location, "No Residencial", 8000.0),
        (2020, 1, *location, "Alumbrado", 5000.0),
        (2020, 13, *location, "Residencial", 6000.0),
        (2017, 1, *location, "Residencial", 7000.0),
        (2020, 1, "s/i", location[1], "Residencial", 8000.0),
        (2020, 1, location[0], "Nowhere", "Residencial", 9000.0),
    ]
    write_source(tmp_path, "tariff_billing", tariff_records)
    sales = [
        (2020, 1, "Acme", *location, "Comercial", "x", "-1,5"),
        (2020, 2, "Acme", *location, "Minero", "x", "ND"),
    ]
    write_source(tmp_path, "contract_sales", sales)

    for _ in range(2):
        ledger_df = billing.build_sector_ledger(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    keys = (month(2020, 1), "OREL", "PUERTO BALBIDARGO", "BALBIDARGO PUERTO")
    assert rows(ledger_df) == [(*keys, 3.0, 2.5, 4.0, 0.0, 0.0, 9.5)]
    assert read_report(tmp_path / "out", "unmatched_billed_names").values.tolist() == [
        ["NOWHERE", 9.0]
    ]
    assert dict(read_report(tmp_path / "out", "energy_left_out").values) == {
        "no sector": 5.0,
        "invalid month": 6.0,
        "outside the ledger years": 7.0,
        "unknown place": 8.0,
        "unmatched name": 9.0,
    }


def test_cleans_tariff_csv_with_json_aliases(spark, tmp_path):
    # The mojibake region name is synthetic test data.
    lines = [
        "anio;mes;region;comuna;tipo_clientes;energia_kwh;unused",
        "2020.0;3;RegiÃ³n de Orel; ñandú ;Residencial;12.5;x",
        "2020;;Región Nueva;s/i;;junk;x",
    ]
    (tmp_path / "tariff_billing.csv").write_text("\n".join(lines), "utf-8-sig")
    (tmp_path / "aliases.json").write_text('{\n "OREL": "OR"\n}', "utf-8-sig")
    clean_df = billing.clean_tariff_billing(
        spark, str(tmp_path), str(tmp_path), str(tmp_path / "aliases.json")
    )
    assert rows(clean_df) == [
        (None, "NUEVA", None, None, None, None),
        (month(2020, 3), "OREL", "OR", "ÑANDÚ", "Residencial", 12.5),
    ]
    assert read_report(tmp_path, "regions_without_code").values.tolist() == [
        ["NUEVA", 1]
    ]


def test_sales_csv_keeps_energy_as_string_until_parsed(spark, tmp_path):
    lines = [
        "anio;nro_mes;razon_social_cliente;region;comuna;sector_economico;subsector_economico;retiro_energia_mwh",
        '2020;1;"Acme; ""Sur""";s/i;Orel;Minero;Cobre;1.234',
        "2020;1;Acme;;Orel;Minero;Cobre;1",
        "2020;1;Acme;Norte;Orel;Minero;Cobre;ND",
    ]
    (tmp_path / "contract_sales.csv").write_text("\n".join(lines), "utf-8")
    write_source(tmp_path, "region_layer", [])
    clean_df = billing.clean_contract_sales(spark, str(tmp_path), str(tmp_path))
    assert rows(clean_df, "customer", "region", "mwh") == [
        ('Acme; "Sur"', None, pytest.approx(1234))
    ]
    assert read_json_report(tmp_path, "dropped_contract_sales") == [
        {"received": 3, "dropped": 2}
    ]
