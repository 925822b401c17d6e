"""Edge case tests for column expressions and Period."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from wardbook import Period
from wardbook.functions.columns import (
    map_columns_to_labels,
    snake_case,
    deduplicate_names,
)
from wardbook.functions.dates import (
    age_in_years,
    timestamp_ntz_literal,
    format_time,
    timestamp_text,
)
from wardbook.functions.labels import Band, band, percentage, recode
from wardbook.functions.text import (
    is_filled,
    contains_ignore_case,
    plain_number,
    concat_with_spaces,
    two_decimals,
)
from wardbook.functions.value_filter import ValueFilter


def evaluate_on_literals(spark, column_fn, inputs):
    return list(
        spark.range(1).select(*[column_fn(lit(value)) for value in inputs]).first()
    )


def test_period_includes_entire_first_and_last_day(spark):
    timestamps = [
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-12-31 23:59:59.999999",
        "2020-01-01",
    ]
    inputs = [timestamp_ntz_literal(datetime.fromisoformat(ts)) for ts in timestamps]
    assert evaluate_on_literals(spark, Period.year(2019).covers, inputs) == [
        False,
        True,
        True,
        False,
    ]


def test_period_supports_min_and_max_dates(spark):
    assert evaluate_on_literals(
        spark, Period(date.min, date.max).covers, [timestamp_ntz_literal(datetime.max)]
    ) == [True]
    assert Period.month(9999, 12).months() == [Period.month(9999, 12)]


def test_period_splits_at_month_boundaries():
    months = Period("2020-01-20", "2020-03-05").months()
    assert months == [
        Period("2020-01-20", "2020-01-31"),
        Period.month(2020, 2),
        Period("2020-03-01", "2020-03-05"),
    ]
    assert [month.is_calendar_month for month in months] == [False, True, False]


@pytest.mark.parametrize(
    "start",
    [
        "2019-02-30",
        "2019-01-01' OR '1'='1",
        "2021-01-01",
        20190101,
        datetime(2019, 1, 1),
    ],
)
def test_period_rejects_invalid_start_or_start_after_end(start):
    with pytest.raises(ValueError):
        Period(start, "2019-12-31")


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [
        date(2016, 2, 28),
        date(2016, 2, 29),
        date(2017, 2, 28),
        date(2017, 3, 1),
        date(2020, 2, 29),
    ]
    assert evaluate_on_literals(
        spark, lambda day: age_in_years(lit(date(2016, 2, 29)), day), days
    ) == [None, 0, 0, 1, 4]


def test_timestamp_in_session_timezone_dst_gap_is_formatted_unchanged(spark):
    dst_gap_inputs = [timestamp_ntz_literal(datetime(2019, 3, 10, 2, 30, 5, 250))]
    assert evaluate_on_literals(spark, timestamp_text, dst_gap_inputs) == [
        "2019-03-10 02:30:05"
    ]
    assert evaluate_on_literals(
        spark, lambda ts: format_time(ts, "hh:mm:ss a"), dst_gap_inputs
    ) == ["02:30:05 AM"]


def test_two_decimals_rounds_half_away_from_zero(spark):
    formatted = evaluate_on_literals(
        spark,
        two_decimals,
        [7.0, 0.125, -0.125, 2.675, -0.001, 1e40, lit(None).cast("double")],
    )
    assert formatted == [
        "7.00",
        "0.13",
        "-0.13",
        "2.68",
        "0.00",
        "1" + "0" * 40 + ".00",
        None,
    ]


def test_plain_number_parses_only_unsigned_ascii_decimals(spark):
    texts = ["12", " 11.5 ", "12,5", "<0.1", "12.", ".5", "1e3", "-4", "20\n", "١٢", ""]
    assert evaluate_on_literals(spark, plain_number, texts) == [12.0, 11.5] + [None] * 9


def test_contains_ignore_case_matches_literally_and_ignores_only_ascii_case(spark):
    texts = ["x" * 60_000 + "\ninj. Td", "reINJ. TDx", "INJx TD", "inj.td", "ınj. td"]
    assert evaluate_on_literals(
        spark, lambda text: contains_ignore_case(text, "INJ. TD"), texts
    ) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_blank_text_and_null_name_parts(spark):
    null_string = lit(None).cast("string")
    assert evaluate_on_literals(
        spark, is_filled, ["a", "\t", "  ", "", null_string]
    ) == [True, True, False, False, False]
    assert evaluate_on_literals(
        spark,
        lambda middle: concat_with_spaces(lit("A"), middle, lit("C")),
        ["B", null_string],
    ) == ["A B C", None]


def test_band_recode_and_percentage(spark):
    bands = [Band("low", 0, 7), Band("high", 7)]
    assert evaluate_on_literals(
        spark, lambda number: band(number, bands), [-1, 0, 6.9, 7, 1e9]
    ) == [
        None,
        "low",
        "low",
        "high",
        "high",
    ]
    assert evaluate_on_literals(
        spark, lambda code: recode(code, {"a": 1, "b": 1, "c": 2}, 9), "abcd"
    ) == [1, 1, 2, 9]
    assert evaluate_on_literals(
        spark, lambda total: percentage(lit(1), total), [4, 0]
    ) == [25.0, None]


def test_value_filter_parses_ranges_and_literals():
    parsed = ValueFilter.parse(["0..20", "100..", "..-1.5", "7", "True"])
    assert parsed.ranges == ((0, 20), (100, math.inf), (-math.inf, -1.5), (7, 7))
    assert parsed.literals == ("7", "True")
    with pytest.raises(ValueError, match="reversed"):
        ValueFilter.parse(["5..1"])


def test_labels_convert_to_unique_column_names():
    assert [
        snake_case(label)
        for label in ("Visit Status", "primaryContact", "SF, Date (x)")
    ] == [
        "visit_status",
        "primary_contact",
        "sf_date_x",
    ]
    assert map_columns_to_labels(["Weight", "WEIGHT"]) == {
        "weight": "Weight",
        "weight_2": "WEIGHT",
    }
    assert deduplicate_names(["ID", "a", "A", ""], taken=["id"]) == [
        "ID_2",
        "a",
        "A_2",
        "_2",
    ]
