import math
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tillhouse.functions.dates import (
    calendar_days_between,
    calendar_parts,
    elapsed_days,
    format_iso_timestamp,
)
from tillhouse.functions.geo import great_circle_km
from tillhouse.functions.parsing import null_if_missing, parse, parse_leniently
from tillhouse.functions.text import STRIP_CHARS, normalize_code, fold, words
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.sources.schemas import BIGINT, DOUBLE, MONEY, SMALLINT, TIME


def evaluate_expression(spark, expression, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_fold_normalizes_case_accents_and_surrounding_whitespace(spark):
    cases = {
        "\tSÃO Paulo ": "sao paulo",
        "Sa\u0303o  Paulo\u00a0": "sao  paulo",
        "4º": "4o",
        "Raﬁ": "rafi",
        "Łódź": "łodz",
        " \u2003 ": "",
        None: None,
    }
    assert evaluate_expression(spark, fold("text"), cases) == cases


def test_fold_matches_unicodedata(spark):
    # Characters up to Unicode 3.2 are supported by every version of Python, Java and ICU.
    chars = [
        chr(code_point)
        for code_point in range(1, 0x20000)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [" ".join(chars[start : start + 40]) for start in range(0, len(chars), 40)]

    def reference_fold(text):
        decomposed = unicodedata.normalize("NFKD", text.strip(STRIP_CHARS).lower())
        return decomposed.translate(
            {ord(char): None for char in decomposed if unicodedata.combining(char)}
        )

    assert evaluate_expression(spark, fold("text"), texts) == {
        text: reference_fold(text) for text in texts
    }


def test_normalize_code_only_strips_and_uppercases(spark):
    cases = {" sp\n": "SP", "são": "SÃO", "\u00a0": "", None: None}
    assert evaluate_expression(spark, normalize_code("text"), cases) == cases


def test_tokenization_drops_punctuation(spark):
    cases = {'Não "chegou"... 2x!': ["nao", "chegou", "2x"], "?!": []}
    assert evaluate_expression(spark, words("text"), cases) == cases


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            BIGINT,
            {
                " 01037 ": 1037,
                "+7": 7,
                "-0": 0,
                "1.0": None,
                "1e3": None,
                "\t1": None,
                "1\n": None,
                "9" * 19: None,
            },
        ),
        (SMALLINT, {"32767": 32767, "32768": None, "٣": None}),
        (
            MONEY,
            {
                "1.005": Decimal("1.00"),
                "1.015": Decimal("1.02"),
                "-1.0050": Decimal("-1.00"),
                "1.005" + "0" * 60 + "1": Decimal("1.01"),
                "1.014" + "9" * 60: Decimal("1.01"),
                "0" * 60 + "3": Decimal("3.00"),
                "999999999999.994": Decimal("999999999999.99"),
                "999999999999.995": None,
                "9" * 33 + ".999": None,
                "9" * 60: None,
                ".5": None,
                "5.": None,
                "1,5": None,
            },
        ),
        (
            TIME,
            {
                " 2018-01-02 ": datetime(2018, 1, 2),
                "2022-09-11T00:30:00.25": datetime(2022, 9, 11, 0, 30, 0, 250000),
                "2023-02-29": None,
                "2023-1-2": None,
                "2023-01-02 10:00": None,
                "2023-01-02 24:00:00": None,
                "2023-01-02 10:00:00Z": None,
                "2023-01-02 10:00:00.1234567": None,
                "0000-01-01": None,
            },
        ),
    ],
    ids=["bigint", "smallint", "money", "time"],
)
def test_strict_parsing_returns_null_for_invalid_input(spark, data_type, cases):
    assert evaluate_expression(spark, parse("text", data_type), cases) == cases


def test_null_tokens_require_exact_match(spark):
    cases = {"": None, "NA": None, "None": None, " NA": " NA", "na": "na", " ": " "}
    assert evaluate_expression(spark, null_if_missing("text"), cases) == cases


def test_january_first_can_fall_in_previous_iso_year(spark):
    calendar_df = (
        create_small_dataframe(spark, [(date(2017, 1, 1),)], "d date")
        .withColumns(calendar_parts("d"))
        .drop("d")
    )
    assert tuple(calendar_df.first()) == (
        2017,
        1,
        1,
        "January",
        1,
        7,
        "Sunday",
        52,
        True,
    )


def test_day_differences_use_wall_clock_time(spark):
    cases = {
        ("2023-01-01 23:00", "2023-01-02 01:00"): (1, 0),
        ("2023-01-01 12:00", "2023-01-01 11:00"): (0, -1),
        ("2023-01-02 12:00", "2023-01-01 12:00"): (-1, -1),
        ("2022-09-10 12:00", "2022-09-11 12:00"): (1, 1),
        ("2022-09-11 00:30", "2022-09-12 00:45"): (1, 1),
    }
    df = create_small_dataframe(
        spark,
        [tuple(map(datetime.fromisoformat, interval)) for interval in cases],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(
        calendar_days_between("a", "b"), elapsed_days("a", "b")
    ).collect() == list(cases.values())


def test_iso_timestamp_has_zero_or_six_fractional_digits(spark):
    cases = {
        "2022-09-11 00:30:00": "2022-09-11T00:30:00",
        "2023-01-31 08:05:00.5": "2023-01-31T08:05:00.500000",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, format_iso_timestamp(col("text").cast("timestamp_ntz")), cases
        )
        == cases
    )


def test_great_circle_distances(spark):
    routes = [
        (1.5, 2.5, 1.5, 2.5),
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 0.0, -10.0, 180.0),
        (None, 0.0, 0.0, 0.0),
        (math.inf, 0.0, 0.0, 0.0),
    ]
    distances_df = create_small_dataframe(
        spark, routes, "a double, b double, c double, d double"
    ).select(great_circle_km(*"abcd"))
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        [0, 6371 * math.pi / 2, 6371 * math.pi, None, None]
    )


@pytest.mark.parametrize(
    "kind, cases",
    [
        (BIGINT, {" 40.0 ": 40, "+007": 7, "1.5e1": 15, "-1200E-2": -12}),
        (BIGINT, {"0e999999999999": 0, "9007199254740993.0": 2**53 + 1}),
        (
            BIGINT,
            dict.fromkeys(
                [
                    "40.5",
                    "40.",
                    ".0",
                    "1.0.0",
                    "1e19",
                    "1e-999",
                    "1e",
                    "e1",
                    "0x10",
                    "1 0",
                    "1e2.0",
                ]
            ),
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.00"),
                "1015e-3": Decimal("1.02"),
                "1e-999": 0,
                "1e12": None,
                "1,5": None,
            },
        ),
        (MONEY, {"1005" + "0" * 50 + "1e-54": Decimal("1.01"), "0.0001e4": 1}),
        (DOUBLE, {"-2.5e1": -25.0, "1e400": None, "Infinity": None, "1d": None}),
        (
            TIME,
            {
                f"2023-01-02{time}": datetime(2023, 1, 2, 9)
                for time in (" 09:00", "T09:00Z", " 09:00:00-03:00")
            },
        ),
        (TIME, {" 2023-01-02 ": datetime(2023, 1, 2)}),
        (TIME, {"2023-01-02T09:00:01.5+05:30": datetime(2023, 1, 2, 9, 0, 1, 500000)}),
        (
            TIME,
            dict.fromkeys(
                ["2023-02-30 09:00", "2023-01-02 24:00", "2023-01-02 09:00+25:00"]
            ),
        ),
        (TIME, dict.fromkeys(["2023-01-02Z", "02/01/2023"])),
    ],
)
def test_lenient_parsing_accepts_alternative_formats(spark, kind, cases):
    assert evaluate_expression(spark, parse_leniently("text", kind), cases) == cases
