import math
import re
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takerate.functions import cells
from takerate.functions.commission import commission_rate, contribution
from takerate.functions.photos import photo_link_from_json, photo_link_from_list
from tests.building import LOGISTICS, PENALTY, RETURN, SALE, make_df
from tests.comparing import assert_rows, collect_rows


def evaluate(spark, function, values, data_type="string") -> list:
    input_df = make_df(spark, f"cell {data_type}", [(value,) for value in values])
    return [
        value for (value,) in collect_rows(input_df.select(function(F.col("cell"))))
    ]


def assert_parses(spark, function, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


def test_parse_number(spark):
    valid = {
        "1,5": 1.5,
        "-1.5": -1.5,
        ",5": 0.5,
        "5.": 5.0,
        " 12 ": 12.0,
        "+8,7E+02": 870.0,
    }
    invalid = [
        None,
        "",
        " ",
        "1 234,5",
        "1\xa0234",
        "1,234.5",
        "15%",
        "nan",
        "inf",
        "1e999",
    ]
    accepted_by_casts = ["12d", "12f", "0x1p3", "1_000", "\t1", "1\n", "١٢", "Infinity"]
    expected = valid | dict.fromkeys(invalid + accepted_by_casts)
    assert_parses(spark, cells.parse_number, expected)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("0123456789,.eE+- d", max_size=7), min_size=40, max_size=200))
def test_parse_number_matches_reference_parser(spark, texts):
    def reference_parse(text: str) -> float | None:
        text = text.replace(",", ".").strip(" ")
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    assert evaluate(spark, cells.parse_number, texts) == [
        reference_parse(text) for text in texts
    ]


def test_parse_day_ignores_time_and_offset(spark):
    same_day = [
        "2024-01-05",
        "2024-01-05T01:30:00+03:00",
        "2024-01-05 23:59:59Z",
        "2024-01-05T\nx",
    ]
    invalid = [
        None,
        "",
        "05.01.2024",
        "2024-04-31",
        "2023-02-29",
        "2024-01",
        "2024",
        "2024-1-5",
    ]
    invalid += [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-055",
        "2024-01-05x",
        "0000-01-01",
    ]
    expected = dict.fromkeys(same_day, date(2024, 1, 5)) | dict.fromkeys(invalid)
    assert_parses(spark, cells.parse_day, expected)
    assert_parses(spark, lambda col: cells.parse_day(cells.strip_time(col)), expected)


def test_day_fault_flags_missing_and_malformed_dates(spark):
    expected = {
        None: "undated",
        "": "undated",
        " ": "malformed_date",
        "2024-01-05": None,
    }
    assert_parses(spark, cells.day_fault, expected)


def test_parse_formatted_date_requires_exact_match(spark):
    invalid = ["", "30.02.2024", "5.1.2024", "05.01.24", "05.01.2024 ", "2024-01-05"]
    invalid += [
        " 05.01.2024",
        "05.01.0000",
        "05.01.20245",
        "05.01.+20245",
        "05.01.2024 10:00",
    ]
    expected = {"05.01.2024": date(2024, 1, 5)} | dict.fromkeys(invalid)
    assert_parses(
        spark, lambda col: cells.parse_formatted_date(col, "dd.MM.yyyy"), expected
    )


def test_parse_utc_time(spark):
    invalid = [
        "",
        "2024-01-05T10:00:00",
        "2024-01-05T24:00:00Z",
        "2024-01-05T10:00:60Z",
    ]
    expected = {"2024-01-05T23:30:00Z": datetime(2024, 1, 5, 23, 30, tzinfo=UTC)}
    assert_parses(spark, cells.parse_utc_time, expected | dict.fromkeys(invalid))


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 5, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert evaluate(spark, cells.utc_day, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]


def test_photo_link_from_json(spark):
    # The malformed JSON below is synthetic test data.
    links = {
        '[{"big":"b","url":"u"}]': "b",
        ' [{"url":"u"}] ': "u",
        '[{"big":"b"},5,null]': "b",
        '[{"Big":"b","url":"a\\/\\u0436"}]': "a/ж",
        '[{"big":"null"}]': "null",
    }
    no_link = [
        None,
        "",
        "junk",
        "[]",
        "[null]",
        '["big"]',
        '{"big":"b"}',
        "[{'big':'b'}]",
    ]
    no_link += [
        '[{"big":null,"url":"u"}]',
        '[{"big":"","url":"u"}]',
        '[{"big":5,"url":"u"}]',
    ]
    no_link += [
        '[{"big":["b"]}]',
        '[{"x":1},{"big":"b"}]',
        '[[{"big":"b"}]]',
        '[{"big":"b"},{"bi',
    ]
    no_link += ['[{"big":"b"},]', '[{big:"b"}]', '[{"big":"b"},NaN]']
    assert_parses(spark, photo_link_from_json, links | dict.fromkeys(no_link, ""))


def test_photo_link_from_list(spark):
    photos = [[{"big": "b", "url": "u"}], [{"url": "u"}], [{"big": "", "url": "u"}]]
    photos += [[None], [], None]
    data_type = "array<struct<big: string, url: string>>"
    assert evaluate(spark, photo_link_from_list, photos, data_type) == [
        "b",
        "u",
        "",
        "",
        "",
        "",
    ]


def test_commission_rate_and_contribution(spark):
    cases = [
        (SALE, 200.0, 150.0, 25.0, 50.0),
        (SALE, 100.0, 120.0, -20.0, -20.0),
        (RETURN, 100.0, 85.0, 15.0, -15.0),
        (LOGISTICS, 0.0, 30.0, 0.0, -30.0),
        (LOGISTICS, None, 30.0, 0.0, -30.0),
        (SALE, -5.0, 1.0, 0.0, -6.0),
        (SALE, None, 40.0, 0.0, None),
        (SALE, 100.0, None, None, None),
        (PENALTY, 0.0, 500.0, 0.0, 0.0),
    ]
    lines_df = make_df(spark, "kind string, retail double, pay double", cases)
    rate = commission_rate(lines_df.retail, lines_df.pay)
    amount = contribution(lines_df.kind, lines_df.retail, lines_df.pay)
    assert_rows(lines_df.select("*", rate, amount), cases)
