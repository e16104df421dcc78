"""Table-driven tests for column expressions."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.functions import csv_fields, json_values, money, numbers, times
from tallymill.functions.words import (
    ASCII_WORD_TOKENIZER,
    UNICODE_WORD_TOKENIZER,
    WordRule,
)
from tallymill.session import overridden


@pytest.fixture
def check(spark):
    def assert_expression_results(build_expr, cases: dict, input_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        results = [
            row[0] for row in input_df.select(build_expr(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        yield assert_expression_results


def test_ascii_tokenizer_splits_on_non_alphanumeric_characters(check):
    cases = {
        "The cat is a Cat; the DOG isn't.": ["cat", "cat", "dog", "isn", "t"],
        "café 007 dog_cat": ["caf", "007", "dog", "cat"],
        "An a IS are the": [],
        "\N{KELVIN SIGN}m": ["km"],
        None: None,
    }
    check(ASCII_WORD_TOKENIZER.split, cases)


def test_unicode_and_custom_tokenizers(check):
    check(
        UNICODE_WORD_TOKENIZER.split, {"The Café-Größe 中文": ["café", "größe", "中文"]}
    )
    check(WordRule("[a-z']+", ("cat",)).split, {"The cat isn't 7": ["the", "isn't"]})


def test_rounds_half_away_from_zero(check):
    cases = {1.005: Decimal("1.01"), -1.005: Decimal("-1.01"), 0.00495: Decimal("0.01")}
    cases |= {0.004: Decimal(0), math.inf: None, math.nan: None, None: None}
    check(
        lambda price: money.round_to_cents(money.amount(F.lit(1), price)),
        cases,
        "double",
    )


def test_average_avoids_double_rounding(check):
    # The first quotient is 0.0049999975, which would become half a cent if rounded to six places.
    total = F.lit(Decimal(10_000)).cast(money.CENTS_TYPE)
    cases = {2_000_001: Decimal(0), 2_000_000: Decimal("0.01"), 0: None}
    check(lambda count: money.average_in_cents(total, count), cases, "bigint")


def test_parses_invoice_timestamps(check):
    cases = {"1/2/2024 3:04": datetime(2024, 1, 2, 3, 4)}
    cases |= {" 01/02/2024 00:00 ": datetime(2024, 1, 2)}
    cases |= dict.fromkeys(
        ["2/30/2024 1:00", "25/12/2023 9:05", "1/2/2024", "1/2/24 3:04", ""]
    )
    check(times.parse_time, cases)


def test_parses_iso_timestamps(check):
    noon = datetime(2024, 3, 9, 12)
    valid_timestamps = [
        "2024-03-09 12:00:00",
        " 2024-03-09T12:00:00Z ",
        "2024-03-09T14:00:00+02:00",
    ]
    valid_timestamps += [
        "2024-03-09 12:00",
        "2024-03-09T10:30-01:30",
        "2024-03-09T13:00:00.0+0100",
    ]
    invalid_timestamps = [
        "2024",
        "2024-03-09",
        "12:00:00",
        "2024-02-30 12:00:00",
        "now",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_timestamps, noon) | dict.fromkeys(invalid_timestamps)
    cases |= {"2024-03-09 12:00:00.25": noon.replace(microsecond=250_000)}
    check(times.parse_iso_time, cases)


def test_window_start_and_epoch_day_for_pre_epoch_timestamps(check):
    def get_window_start(text):
        return times.floor_time(times.parse_iso_time(text), 300)

    check(get_window_start, {"1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 55)})
    epoch_day_cases = {"1969-12-31 23:59:59.5": -1, "1970-01-01 23:00:00": 0}
    check(lambda text: times.epoch_day(times.parse_iso_time(text)), epoch_day_cases)


def test_parses_integer_part_without_precision_loss(check):
    cases = {"17.0": 17, " -1.9 ": -1, f"{2**63 - 1}.0": 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1e3", ".5", "5.", "1,5", ""])
    check(lambda text: numbers.parse_integer_part(text, "bigint"), cases)


def test_splits_csv_fields(check):
    cases = {
        'a,"b,c","d""e"': ["a", "b,c", 'd"e'],
        ',"",': ["", "", ""],
        '12",\\,"\\"': ['12"', "\\", "\\"],
        '"""", x ,z': ['"', " x ", "z"],
    }
    cases |= dict.fromkeys(["a,b", "a,b,c,d", 'a,b,"c', 'a,b,"c""', '"a,b,c'])
    check(lambda line: csv_fields.split_fields(line, 3), cases | {"é,,": ["é", "", ""]})


def test_parse_object_accepts_only_single_complete_json_object(check):
    valid_lines = ["{}", ' {"a": [1, {"b": null}]} ']
    invalid_lines = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "[{}]",
        "null",
        "{'a': 1}",
    ]
    cases = dict.fromkeys(valid_lines, True) | dict.fromkeys(
        [*invalid_lines, '{"a": NaN}'], False
    )
    check(lambda line: json_values.parse_object(line).isNotNull(), cases)


def test_extracts_json_values_by_type(check):
    def extract_values(text):
        extractor_names = [
            "json_type",
            "string_value",
            "number_value",
            "lenient_number",
            "lenient_integer",
        ]
        return F.struct(
            *(
                getattr(json_values, name)(F.parse_json(text))
                for name in extractor_names
            )
        )

    cases = {
        "7": ("number", None, 7.0, 7.0, 7),
        "2.5": ("number", None, 2.5, 2.5, None),
        '"+7"': ("string", "+7", None, 7.0, 7),
        '"2.5"': ("string", "2.5", None, 2.5, None),
        '"NaN"': ("string", "NaN", None, None, None),
        '"caf\\u00e9"': ("string", "café", None, None, None),
        "true": ("boolean", None, None, None, None),
        "null": ("null", None, None, None, None),
        "[1]": ("array", None, None, None, None),
        "{}": ("object", None, None, None, None),
    }
    check(extract_values, cases)
