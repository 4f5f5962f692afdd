"""Tests comparing column expressions with Python's built-in string, date, number and CSV handling."""

import csv
import math
import random
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from recordlake.functions import dates, numbers, phones, text
from recordlake.functions.csv_fields import split_fields
from recordlake.sources.dataset import create_small_df
from tests.builders import NOON
from tests.odd_tables import AUDIT_INCOME_TEXTS, DATE_TEXTS, VALUES_BY_COLUMN


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, enumerate(values), f"position int, value {data_type}"
        )
        return [
            row[1]
            for row in sorted(df.select("position", column_fn(col("value"))).collect())
        ]

    return evaluate


def test_strip_matches_python_strip(apply):
    values = [f"{space}a{space}b{space}" for space in text.WHITE_SPACE] + [
        "​a﻿",
        "",
        text.WHITE_SPACE,
    ]
    assert len(text.WHITE_SPACE) == 29
    assert apply(text.strip, values) == [value.strip() for value in values]


def test_squeeze_collapses_same_whitespace_as_python_split(apply):
    values = [f"a{chr(code_point) * 2}b" for code_point in range(0x3100)]
    assert apply(text.squeeze, values) == [" ".join(value.split()) for value in values]


def test_comparable_collapses_whitespace_and_uppercases(apply):
    values = VALUES_BY_COLUMN["nm_cliente"]
    assert apply(text.comparable, values) == [
        " ".join((value or "").split()).upper() or None for value in values
    ]


def test_label_maps_null_and_blank_to_unknown(apply):
    assert apply(text.label, [None, "\xa0", " peru\t"]) == [
        "UNKNOWN",
        "UNKNOWN",
        "PERU",
    ]


def test_removes_composed_and_decomposed_accents(apply):
    values = [
        "São Luís",
        unicodedata.normalize("NFD", "São Luís"),
        "Øresund",
        "ザ",
        None,
    ]
    assert apply(text.without_accents, values) == [
        "Sao Luis",
        "Sao Luis",
        "Øresund",
        "サ",
        None,
    ]


def test_parse_iso_date_matches_python_fromisoformat(apply):
    def parse_with_python(value):
        try:
            return date.fromisoformat(value)
        except (TypeError, ValueError):
            return None

    iso_week_dates = [
        f"{year}-W{week:02}-{day}"
        for year in range(2014, 2028)
        for week in (0, 1, 52, 53, 54)
        for day in (0, 1, 7, 8)
    ]
    values = [
        *DATE_TEXTS,
        *iso_week_dates,
        None,
        "",
        "   ",
        "not-a-date",
        "2024",
        "2024-5-1",
        "2024-w19-5",
        "２０２４-05-10",
        "1500-02-29",
    ]
    values += [
        "0001-W01-1",
        "9999-W52-5",
        "9999-W52-6",
        "9999W527",
        "9999-W53",
        "2024W19",
        "2024-W195",
        "2024-0510",
    ]
    assert apply(dates.parse_iso_date, values) == [
        parse_with_python(value) for value in values
    ]


def test_parse_number_matches_python_float_except_nan(apply):
    def parse_with_python(value):
        try:
            return None if math.isnan(float(value)) else float(value)
        except ValueError:
            return None

    rng = random.Random(1)
    values = AUDIT_INCOME_TEXTS + ["1e999", "1_" * 5000 + "1", "+INF", "1f"]
    values += [
        "".join(rng.choices("0123_.e+-", k=rng.randint(1, 6))) for _ in range(2000)
    ]
    assert apply(numbers.parse_number, values) == [
        parse_with_python(value) for value in values
    ]


def test_finite_amount_nulls_negative_and_non_finite_values(apply):
    values = [None, math.nan, math.inf, -1.0, 0.0, 2.5]
    assert apply(numbers.finite_amount, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        2.5,
    ]


def test_ratios_round_half_up(apply):
    assert apply(
        lambda denominator: numbers.rounded_ratio(lit(300), denominator, 1),
        [48, 2000, 0],
        "bigint",
    ) == [6.3, 0.2, None]


def test_valid_phone_requires_exact_format(apply):
    invalid_phones = [
        " (11)91234-5678",
        "(11)91234-5678\n",
        "(11)1234-5678",
        "(11) 91234-5678",
        "(１１)91234-5678",
        "",
        None,
    ]
    assert apply(phones.valid_phone, ["(11)91234-5678", *invalid_phones]) == [
        "(11)91234-5678"
    ] + [None] * len(invalid_phones)


def test_reformat_phone_requires_complete_number(apply):
    values = [
        "+55 11 91234-5678",
        "55912345678",
        "011912345678",
        "4411912345678",
        "1234",
    ]
    assert apply(phones.reformat_phone, values) == [
        "(11)91234-5678",
        "(55)91234-5678",
        None,
        None,
        None,
    ]


def test_completed_years_increments_on_birthday(apply):
    birth_dates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2001, 2, 28),
        date(2001, 3, 1),
        date(2030, 1, 1),
        None,
    ]
    assert apply(
        lambda birth_date: dates.completed_years(birth_date, date(2001, 2, 28)),
        birth_dates,
        "date",
    ) == [1, 0, 0, None, None, None]


def test_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        NOON - timedelta(hours=11, minutes=59),
        NOON + timedelta(hours=11, minutes=59),
        NOON.replace(year=1969),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]


def test_split_fields_matches_python_csv_reader(apply):
    lines = [
        "a,b",
        ",",
        " a , b ",
        '"a,b",c',
        '"a ""b"", c",""',
        'a"b"c,d',
        '"""",x',
        '"' + 'a""' * 9000 + '",z',
        "\\,\\",
    ]
    assert apply(split_fields, lines) == list(csv.reader(lines))
