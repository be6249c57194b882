"""Tests for column expressions, checked against plain Python."""

import math
import sys
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from wattshed.functions import calendar, names, numbers, text


@pytest.fixture(scope="module")
def apply(frame):
    """Return a function that evaluates an expression over column `v` for each value, preserving order."""

    def evaluate(expression, values, data_type="string"):
        return [
            row[0]
            for row in frame([(value,) for value in values], f"v {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate


def nfkd_ascii(value: str) -> str:
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()


def test_fold_accents_matches_nfkd_for_every_decomposable_character(apply):
    characters = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    values = [f"a{character}z" for character in (*characters, "ß", "Ł", "水", "🙂")]
    assert apply(text.fold_accents("v"), values) == list(map(nfkd_ascii, values))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=30))
def test_name_join_key_matches_reference_on_arbitrary_text(apply, values):
    assert apply(text.name_join_key("v"), values) == [
        nfkd_ascii(value).strip().upper() or None for value in values
    ]


def test_name_join_key_ignores_case_padding_and_unicode_form(apply):
    spellings = [
        "Peñón",
        unicodedata.normalize("NFD", "Peñón"),
        " peñon\t",
        "\N{NO-BREAK SPACE}PENON\n",
    ]
    assert (
        apply(text.name_join_key("v"), [*spellings, "", " \t", "水", None])
        == ["PENON"] * 4 + [None] * 4
    )


def test_repair_encoding_applies_once_and_only_to_fully_misdecoded_strings(apply):
    # The mojibake strings are synthetic test data.
    cases = {
        "RegiÃ³n": "Región",
        "Los Ã\x81lamos": "Los Álamos",
        "Ã‘uble": "Ñuble",
        "dâ€™Arven": "d’Arven",
        "RegiÃƒÂ³n": "RegiÃ³n",
        "Región": "Región",
        "RegiÃ³n Ñuble": "RegiÃ³n Ñuble",
        "Ã\x91": "Ã\x91",
        "水Ã³": "水Ã³",
        "": "",
        None: None,
    }
    assert apply(text.repair_encoding("v"), cases) == list(cases.values())


def test_canonical_region_names(apply):
    cases = {
        " región del Esterón\t": "ESTERÓN",
        "Región de Gral. Soto": "GENERAL SOTO",
        "s/i ": None,
        "": None,
    }
    cleaned = text.canonical_name("v", text.REGION_PREFIXES, {"GRAL. ": "GENERAL "})
    assert apply(cleaned, cases) == list(cases.values())


def test_parse_locale_number(apply):
    valid = {
        "1.234,5": 1234.5,
        "1.234": 1234.0,
        "\t-5,705 ": -5.705,
        ",5": 0.5,
        "1e3": 1000.0,
        "0": 0.0,
    }
    invalid = [
        "ND",
        "-",
        "",
        "1,2,3",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "12d",
        "0x10",
        "1 000",
        None,
    ]
    assert apply(numbers.parse_locale_number("v"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_arithmetic_handles_nulls_zeros_and_negatives(apply):
    assert apply(numbers.floor_zero("v"), [-1.0, 2.0, None], "double") == [
        0.0,
        2.0,
        None,
    ]
    assert apply(numbers.share_of("1", "v"), [4.0, 0.0, -4.0], "double") == [
        0.25,
        0.0,
        0.0,
    ]
    assert apply(numbers.percent_of("1", "v"), [4.0, 0.0], "double") == [25.0, None]
    assert apply(numbers.row_total(["v", "2"]), [1.0, None], "double") == [3.0, 2.0]


def test_unit_conversions(apply):
    assert apply(numbers.convert_energy("v", "kWh", "GWh"), [2e6], "double") == [2.0]
    assert apply(numbers.convert_energy("v", "TWh", "MWh"), [2.0], "double") == [2e6]
    assert apply(numbers.to_celsius("v"), [273.15, math.nan, None], "double") == [
        0.0,
        None,
        None,
    ]
    assert apply(
        numbers.to_celsius("v", only_above=100), [273.15, 100.0], "double"
    ) == [0.0, 100.0]


def test_month_and_year_helpers(apply):
    assert apply(calendar.month_start("2020", "v"), [0, 2, 13, None], "int") == [
        None,
        date(2020, 2, 1),
        None,
        None,
    ]
    assert apply(calendar.month_start("v", "1"), [1899, 2100, 2101], "int") == [
        None,
        date(2100, 1, 1),
        None,
    ]
    assert apply(calendar.hours_in_year("v"), [2023, 2024, 2100], "int") == [
        8760,
        8784,
        8760,
    ]
    timestamps = [
        datetime(2018, 1, 1),
        datetime(2019, 12, 31, 23),
        datetime(2020, 1, 1),
        datetime(2021, 6, 1),
    ]
    assert apply(
        calendar.in_years("v", [2021, 2018, 2019]), timestamps, "timestamp_ntz"
    ) == [True, True, False, True]


def test_add_hours_ignores_dst_transitions(apply):
    assert apply(calendar.add_hours("v", "24"), [date(2021, 9, 4)], "date") == [
        datetime(2021, 9, 5)
    ]


def test_cyclic_features_wrap_on_last_day_of_leap_year(apply):
    features = calendar.cyclic_features("v")
    (actual,) = apply(
        array(*features.values()), [datetime(2012, 12, 31, 6)], "timestamp_ntz"
    )
    assert actual == pytest.approx([1, 0, 0, 1, 0, 1], abs=1e-12)


def test_name_normalization_aliases_and_tokens(frame):
    schools_df = frame(
        [("ESC. Básica Santa Inés & L. de Ríos S.A.",), ("Liceo A-1",), (None,)],
        "name string",
    )
    normalized_df = schools_df.select(
        names.normalize_name("name").alias("norm")
    ).withColumn("core", names.name_core("norm"))
    aliases = names.name_aliases("norm", "core", names.SCHOOL_ABBREVIATIONS)
    long_row, short_row, null_row = normalized_df.select(
        "*", aliases, names.distinctive_tokens("core")
    ).collect()
    assert long_row[:2] == ("esc basica santa ines l rios", "santa ines rios")
    assert long_row[2] == [
        long_row.norm,
        "esc basica santa ines liceo rios",
        "escuela basica santa ines l rios",
        long_row.core,
    ]
    assert long_row[3] == ["ines", "rios"]
    assert short_row == ("liceo 1", "1", ["liceo 1"], [])
    assert null_row == ("", "", [], [])


def test_keywords_match_whole_words_and_phrases_match_substrings(apply):
    is_education = names.has_keyword(
        "v", names.EDUCATION_WORDS, names.EDUCATION_PHRASES
    )
    assert apply(
        is_education, ["esc norte", "pesca sur", "jardin infantiles", "jardin"]
    ) == [True, False, True, False]
