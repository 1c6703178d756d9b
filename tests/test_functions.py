"""Tests for column expressions. The garbled names are synthetic and deliberately corrupted."""

import random
from datetime import date, timedelta
from functools import partial
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from molinete.columns import JURISDICTION, PROVINCE
from molinete.functions import days, display, measures, names, text
from molinete.operators.serving import compose_rule
from tests.support import plain
from tests.support.rows import assert_maps, evaluate, frame, to_tuples


def generate_random_texts(alphabet, n_texts=2000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(n_texts)]


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.strip, str.strip),
        (text.title_case, plain.title),
        (text.sentence_case, str.capitalize),
    ],
)
def test_trimming_and_casing_match_python(function, expected):
    texts = generate_random_texts("aZñÑéÜжЖº  \t\n\xa0 '’.-_|$\\3\U0001f68c")
    assert_maps(function, {value: expected(value) for value in texts} | {None: None})


def test_title_case_capitalizes_after_every_non_letter():
    cases = {"c.a.b.a": "C.A.B.A", "D'ONOFRIO": "D'Onofrio", "3a sección": "3A Sección"}
    assert_maps(text.title_case, cases)


def test_rewrite_applies_rules_in_order_to_every_match():
    rewrite = partial(text.rewrite, rules=[("ó", "b"), ("bb", "c"), (".*x.*", "y")])
    assert_maps(rewrite, {"Óó-ó": "c-b", "axa\nbb": "y\nc", "": ""})


def test_province_names_are_normalized():
    aliases = (
        "CIUDAD AUTï¿½NOMA DE BUENOS AIRES",
        "c.a.b.a.",
        "\tCABA\xa0",
        "JN",
        None,
    )
    cases = dict.fromkeys([*aliases, "SIN DATOS DE PROVINCIA"], "Buenos Aires") | {
        "ENTRE Rï¿½OS": "Entre Ríos",
        "rio negro": "Río Negro",
        "NEUQUEN": "Neuquén",
        "TUCUMAN": "Tucumán",
        "cordoba capital": "Córdoba Capital",
        "SANTA FE": "Santa Fe",
        "   ": "",
    }
    assert_maps(compose_rule(PROVINCE), cases)


def test_province_rules_match_substrings():
    cases = {
        "PUERTO NUEVO": "Río Negro",
        "JN-2": "Buenos Aires-2",
        "CABALLITO": "Caballito",
    }
    assert_maps(compose_rule(PROVINCE), cases)


def test_unknown_jurisdictions_default_to_caba():
    cases = dict.fromkeys(
        [None, "C.A.B.A.", " caba ", "SIN DATOS DE JURISDICCIÓN"], "CABA"
    ) | {
        "SIN DATOS DE JURISDICCION": "Sin Datos De Jurisdiccion",
        "zona desconocida": "Zona Caba",
        "PROVINCIAL": "Provincial",
        " ": "",
    }
    assert_maps(compose_rule(JURISDICTION), cases)


def test_operator_names_are_repaired_but_not_trimmed():
    cases = {
        "COMPAï¿½ï¿½IA D'ORO s.a.": "Compañia D'Oro S.A.",
        "AÑÑO": "Añño",
        " VÍA ": " Vía ",
        None: "None",
    }
    assert_maps(names.serve_operator, cases)


def test_serve_line_removes_all_prefixes_and_preserves_case():
    cases = {
        "BSAS_LINEA_60a": "60a",
        " bsas_linea_B/Bsas_Linea_C": " B/C",
        None: "None",
    }
    assert_maps(names.serve_line, cases)


def test_is_boat_matches_boat_modes_and_is_false_for_null():
    assert_maps(
        names.is_boat,
        {"LANCHAS": True, "taxi-lancha": True, "TREN": False, None: False},
    )


def test_day_parsing_matches_strict_reference_parser():
    rng = random.Random(2)
    formatted_dates = [
        template.format(day, month, year)
        for template in ("{:02d}/{:02d}/{:04d}", "{}/{}/{:04d}", "{:02d}/{}/{}")
        for year in (0, 1, 25, 1500, 1582, 1900, 2024, 2025, 9999)
        for month in range(14)
        for day in (0, 1, 9, 10, 28, 29, 30, 31, 32)
    ]
    mutated_dates = [
        original[:position] + replacement + original[position + n_replaced :]
        for original in ("19/03/2025", "9/3/2025")
        for position in range(len(original) + 1)
        for replacement in ("", *"0/-+ \t\nT٣é")
        for n_replaced in (0, 1)
    ]
    fuzzed_dates = [
        "{}{}/{}{}/{}{}{}{}".format(*rng.choices("0111 -+T", k=8)) for _ in range(3000)
    ]
    texts = [None, "", "2025-03-09", *formatted_dates, *mutated_dates, *fuzzed_dates]
    assert_maps(days.parse_day, {value: plain.day(value) for value in texts})
    assert_maps(days.is_day, {value: plain.day(value) is not None for value in texts})


def test_parse_day_accepts_explicit_additional_formats():
    parse = partial(days.parse_day, other_formats=["yyyy-M-d"])
    assert_maps(
        parse, {"2025-01-05": date(2025, 1, 5), "1/5/2025": date(2025, 5, 1), "x": None}
    )


def test_is_hour_accepts_only_valid_timestamps_in_expected_format():
    invalid = (
        "2025-02-29T00:00",
        "2025-03-09T24:00",
        "2025-03-09 14:00",
        "2025-03-09T14:00:00",
    )
    assert_maps(
        days.is_hour, {"2024-02-29T23:59": True} | dict.fromkeys(invalid, False)
    )


def test_are_hours_matches_elementwise_validation():
    valid = "2025-03-09T14:00"
    texts = [
        f"{year:04d}-{month:02d}-{day:02d}T{time_of_day}"
        for year in (0, 1, 1900, 2024)
        for month in range(14)
        for day in range(33)
        for time_of_day in ("23:59", "24:00")
    ]
    actual = evaluate(
        days.are_hours, [[valid, value] for value in texts], "array<string>"
    )
    assert actual == evaluate(days.is_hour, texts)
    arrays = [
        [],
        [valid, None],
        [f"{valid},{valid}"],
        [f"{valid},{valid}", None],
        [valid, ""],
    ]
    assert evaluate(days.are_hours, arrays, "array<string>") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_calendar_functions_across_dst_transition():
    week = [date(2025, 9, 1) + timedelta(offset) for offset in range(7)]
    labels = evaluate(days.weekday_label, week, "date")
    assert labels == list(days.WEEKDAY_LABELS) == sorted(labels)
    assert evaluate(days.weekday_caption, labels)[2] == "Miércoles"
    assert evaluate(days.weekday_name, week, "date")[::6] == ["Monday", "Sunday"]
    assert evaluate(days.is_weekend, week, "date") == [False] * 5 + [True] * 2
    assert evaluate(days.week_start, week, "date") == [week[0]] * 7


def test_passenger_counts_are_truncated_and_never_null():
    counts = [1.9, -1.9, None, nan, inf, -inf, 3e9]
    assert evaluate(measures.whole_passengers, counts, "double") == [
        1,
        -1,
        0,
        0,
        0,
        0,
        3 * 10**9,
    ]


def test_percent_change_is_zero_for_nulls_or_non_positive_base():
    pairs_df = frame(
        "value double, base double",
        [(90, 100), (None, 100), (5, 0), (5, -1), (5, None)],
    )
    changes_df = pairs_df.select(measures.percent_change(F.col("value"), F.col("base")))
    assert to_tuples(changes_df) == [(-10.0,), (0.0,), (0.0,), (0.0,), (0.0,)]


def test_number_formatting_matches_python():
    numbers = [0.0, 0.25, 0.35, 0.5, 1.5, 2.5, -0.04, -12.75, 999.95, 1234567.5]
    format_signed = partial(display.signed_number, decimals=1)
    assert_maps(
        format_signed, {number: f"{number:+.1f}" for number in numbers}, "double"
    )
    expected_grouped = {
        number: f"{number:_.0f}".replace("_", ".") for number in numbers
    }
    assert_maps(display.grouped_number, expected_grouped, "double")
