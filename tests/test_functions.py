"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from marketbars.functions import csv_text, dates, display, numbers, regression
from tests.helpers import INF, NAN


def fields(line):
    return transform(csv_text.quoted_fields(line), csv_text.unquote)


CASES = [
    (
        numbers.finite,
        "double",
        [(1.5, 1.5), (NAN, None), (INF, None), (-INF, None), (None, None)],
    ),
    (
        numbers.parse_decimal,
        "string",
        [("1.5", 1.5), ("-.5", -0.5), ("12.", 12.0), ("1e2", 100.0)]
        + [
            (text, None)
            for text in ("", "-", "NaN", "1,5", "1d", "0x1p3", "1e999", "1\n")
        ],
    ),
    (
        numbers.parse_integer,
        "string",
        [("-1", -1), (str(2**63 - 1), 2**63 - 1), (str(2**63), None), ("10.0", None)],
    ),
    (
        numbers.whole_number,
        "double",
        [
            (10.0, 10),
            (-(2.0**63), -(2**63)),
            (2.0**63, None),
            (10.5, None),
            (NAN, None),
        ],
    ),
    (numbers.round_half_even, "double", [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01)]),
    (
        dates.parse_date,
        "string",
        [("2024-02-29", date(2024, 2, 29)), ("2024", None)]
        + [
            (text, None)
            for text in ("2023-02-29", "2024-1-5", "0000-01-01", "2024-01-05 ")
        ],
    ),
    (
        dates.leading_date,
        "string",
        [("2024-01-05T23:00-0900", date(2024, 1, 5)), ("5/1/24", None)],
    ),
    (
        dates.utc_day,
        "timestamp",
        [
            (datetime(2024, 1, 5, 23, 59, 59, 999999), date(2024, 1, 5)),
            (datetime(1969, 12, 31, 23, 59, 59, 500000), date(1969, 12, 31)),
        ],
    ),
    (
        display.money_text,
        "double",
        [(12.344, "$12.34"), (-1.5, "$-1.50"), (-0.001, "$-0.00"), (-0.0, "$0.00")]
        + [(1234567.125, "$1234567.12"), (None, None), (INF, None)],
    ),
    (
        display.percent_text,
        "double",
        [(1.234, "1.23%"), (-0.4, "-0.40%"), (None, None)],
    ),
    (display.score_text, "double", [(0.987, "98.7%"), (-0.0998, "-10.0%")]),
    (
        fields,
        "string",
        [
            ("a,,b,", ["a", "", "b", ""]),
            ('"a, ""b""",""', ['a, "b"', ""]),
            ('5" disk,x', ['5" disk', "x"]),
            ('a,"cut, off', ["a", "cut, off"]),
            ('"' + "é," * 50_000 + '"', ["é," * 50_000]),
        ],
    ),
]


@pytest.mark.parametrize(
    "function, kind, pairs", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function_handles_edge_cases(spark, function, kind, pairs):
    input_df = spark.createDataFrame(
        [(value,) for value, _ in pairs], f"value {kind}"
    ).coalesce(1)
    results = [row[0] for row in input_df.select(function(col("value"))).collect()]
    assert results == [expected for _, expected in pairs]


def test_r2_score_handles_biased_predictions_and_constant_targets(spark):
    input_df = spark.sql("""
        VALUES ('offset', 1d, 2d), ('offset', 3d, 4d), ('flat, met', .1d, .1d),
               ('flat, met', .1d, .1d), ('flat, missed', 5d, 5d), ('flat, missed', 5d, 6d)
        AS rows(name, actual, estimate)
        """)
    score = regression.r2_score(col("estimate"), col("actual"), lit(1), lit(0))
    scores_df = input_df.groupBy("name").agg(score)
    assert dict(scores_df.collect()) == {
        "offset": 0.0,
        "flat, met": 1.0,
        "flat, missed": 0.0,
    }
