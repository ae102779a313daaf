"""Edge-case tests for column expressions, covering input formats and boundary dates. Invalid inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchframe.functions import parsing
from pitchframe.functions.csv import extract_fields, parse_header, split_fields
from pitchframe.functions.football import age, match_results, format_axis_label
from pitchframe.functions.text import (
    blank_to_null,
    contains_sql,
    normalise_choice,
    matches_names,
)
from tests.support import collect_rows


def evaluate(spark, expression, inputs, sql_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"v {sql_type}")
    return dict(collect_rows(df.select("v", expression.alias("result"))))


def assert_evaluates_to(spark, expression, expected: dict, sql_type="string") -> None:
    assert evaluate(spark, expression, expected, sql_type) == expected


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_integer_parsing(spark, any_ansi_mode):
    valid = {
        "7": 7,
        "+4": 4,
        "-0": 0,
        "007": 7,
        "7.0": 7,
        "5.": 5,
        "1e3": 1000,
        "100e-2": 1,
        ".5e1": 5,
    }
    valid |= {
        "0e999999999999": 0,
        "0" * 60 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.00": -(2**63),
    }
    invalid = [
        "",
        ".",
        "-",
        "3f",
        "1d",
        "1.5",
        "1e",
        "NaN",
        "0x1",
        "1_0",
        "٣",
        "1\t",
        "1\n",
        "1e400",
        "1e-400",
    ]
    invalid += [str(2**63), f"{2**63}.0", "1." + "0" * 50 + "1", None]
    assert_evaluates_to(
        spark, parsing.to_integer("v", "bigint"), valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark,
        parsing.to_integer("v", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None, "3e9": None},
    )
    assert_evaluates_to(
        spark,
        parsing.is_whole_number("v"),
        {"1e400": True, "1e-400": False, "3f": False, "0.0": True},
    )


def test_decimal_parsing(spark, any_ansi_mode):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        ".5": "0.5",
        "999.994": "999.99",
        "1e2": "100",
    }
    expected |= {"1e-999999999": "0", "0.004" + "9" * 50: "0"}
    invalid = dict.fromkeys(
        ["999.995", "1e3", "1e2147483647", "1,5", "Infinity", "€12m"]
    )
    assert_evaluates_to(
        spark,
        parsing.to_decimal("v", "decimal(5,2)"),
        {k: Decimal(v) for k, v in expected.items()} | invalid,
    )


NUMERIC_STRINGS = st.from_regex(
    r"[+-]?([0159]{1,20}\.?[0459]{0,6}|\.[0459]{1,6})([eE][+-]?[012]?[0-9])?",
    fullmatch=True,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(NUMERIC_STRINGS, min_size=60, max_size=60))
def test_numeric_parsing_matches_exact_arithmetic(spark, texts):
    def parse_exact(text: str) -> dict:
        number = Decimal(text)
        rounded = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=99))
        is_bigint = number == int(number) and -(2**63) <= number < 2**63
        return {
            "col1": int(number) if is_bigint else None,
            "col2": rounded if abs(rounded) < 10**13 else None,
        }

    parsed = F.struct(
        parsing.to_integer("v", "bigint"), parsing.to_decimal("v", "decimal(15,2)")
    )
    assert_evaluates_to(spark, parsed, {text: parse_exact(text) for text in texts})


def test_date_parsing(spark, any_ansi_mode):
    day = date(2019, 3, 4)
    invalid = dict.fromkeys(
        [
            "2019",
            "2019-03",
            "19-3-4",
            "2019-02-29",
            "0000-01-01",
            "2019-03-04 10:00",
            "Feb 30, 2021",
        ]
    )
    invalid |= dict.fromkeys(
        [
            "March 4, 2019",
            "Mar 4 2019",
            "Abc 4, 2019",
            "Mar 4, 0000",
            "13/4/2019",
            "2019-3/4",
        ]
    )
    iso_dates = {
        "2019-03-04": day,
        "2019-3-4": day,
        "0001-1-1": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    month_name_dates = {
        "Mar 4, 2019": day,
        "mAR 04, 2019": day,
        "Dec 31, 9999": date.max,
    }
    slash_dates = {"2019/3/4": day, "03/04/2019": day}
    assert_evaluates_to(
        spark,
        parsing.to_date("v"),
        invalid | iso_dates | dict.fromkeys(month_name_dates | slash_dates),
    )
    assert_evaluates_to(
        spark,
        parsing.to_month_name_date("v"),
        invalid | month_name_dates | dict.fromkeys(iso_dates | slash_dates),
    )
    assert_evaluates_to(
        spark,
        parsing.to_any_date("v"),
        invalid | iso_dates | month_name_dates | slash_dates,
    )


def test_boolean_choice_and_blank_normalisation(spark):
    assert_evaluates_to(
        spark,
        parsing.to_bool("v"),
        {"1": True, "TRUE": True, "False": False, "yes": None, "2": None},
    )
    assert_evaluates_to(
        spark,
        normalise_choice("v", ["Left", "Both"]),
        {"LEFT": "Left", "both": "Both", "x": None},
    )
    assert_evaluates_to(
        spark, blank_to_null("v"), {"  ": None, " a b ": "a b", "\t": "\t"}
    )


def test_split_fields(spark):
    long_field = 'x""' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"say ""hi""",""""': ['say ""hi""', '""'],
        f'1,"{long_field}"': ["1", long_field],
        '"",' * 20_000: [""] * 20_001,
    }
    malformed = dict.fromkeys(
        ['"open,b', 'a"b', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"' + "x" * 100_000]
    )
    assert_evaluates_to(spark, split_fields("v"), expected | malformed)


def test_header_parsing_and_field_extraction(spark):
    assert_evaluates_to(
        spark,
        parse_header("v"),
        {' ID," Na""me ",': ["id", 'na"me', ""], "": [], '"id': [], " ": [""]},
    )
    fields_df = spark.createDataFrame(
        [([" NA", "NA", "Null", 'a""b'],)], "fields array<string>"
    )
    extracted = extract_fields("fields", "sequence(-1, 4)"), extract_fields(
        "fields", "array(2, 0)", trim=True
    )
    assert collect_rows(fields_df.select(*extracted)) == [
        ([None, " NA", None, "Null", 'a"b', None], ["Null", None])
    ]


def test_name_matching_ignores_case_and_accents_but_not_spaces(spark):
    expected = {
        "Ørsted Ćosić": True,
        "orsted cosić": True,
        "orsted cosic ": False,
        "orsted-cosic": False,
    }
    assert_evaluates_to(spark, matches_names(v="ORSTED COSIC"), expected)


def test_wildcard_search(spark):
    matching = [
        "VEL_U",
        "v_lou",
        "l%100",
        "",
        "o's",
        "st\\a",
        "st\\_f",
        "t\\%park",
        "FØRD",
    ]
    non_matching = ["vel__u", "0\\%", "l\\%", "vel\\_u", ".*", "\\\\", "park\\"]
    is_match = F.expr(contains_sql('r"Vélöu 100% O\'s East\\Afford Park"', "v"))
    assert_evaluates_to(
        spark,
        is_match,
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_age(spark):
    expected = {
        date(2000, 2, 28): 26,
        date(2000, 2, 29): 25,
        date(2027, 2, 27): 0,
        date(2027, 2, 28): -1,
        None: None,
    }
    assert_evaluates_to(spark, age("v", date(2026, 2, 28)), expected, "date")
    assert_evaluates_to(
        spark, age("v", date(2026, 3, 1)), {date(2000, 2, 29): 26}, "date"
    )


def test_match_results(spark):
    matches_df = spark.createDataFrame(
        [(2, 1), (-1, 0), (0, 0), (None, 3)], "home_score int, away_score int"
    )
    played_results = [("Win", "Loss"), ("Loss", "Win"), ("Draw", "Draw")]
    assert collect_rows(matches_df.select(*match_results().values())) == [
        *played_results,
        ("Draw", "Draw"),
    ]
    assert collect_rows(matches_df.select(*match_results(unplayed=None).values())) == [
        *played_results,
        (None, None),
    ]


def test_format_axis_label(spark):
    labels = {
        "1250000": "1.3M",
        "1000000": "1.0M",
        "1249999.999": "1.2M",
        "999999.5": "1000K",
        "12500": "13K",
    }
    labels |= {
        "999.5": "1000",
        "0.5": "1",
        "0": "0",
        "-0.2": "-0",
        "-2500000.5": "-2500001",
    }
    assert_evaluates_to(
        spark,
        format_axis_label(F.col("v")),
        {Decimal(k): v for k, v in labels.items()},
        "decimal(18,3)",
    )
