from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from cartilha.functions import metrics, parsing
from cartilha.functions.sql import identifier, literal
from cartilha.operators.grouping import exact_means
from tests.support import create_df, collect_tuples


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(collect_tuples(df.selectExpr("x", f"{expression} AS y")))


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_to_integer(spark):
    expected = {"12": 12, " -007\t": -7, "+3": 3, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        "12.0",
        "1e3",
        "0x1A",
        "٣",
        "",
        "-",
        "1 2",
        str(2**63),
        "\x001",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parsing.to_integer("x"), expected) == expected


def test_to_double_with_decimal_comma(spark):
    expected = {
        "71,9": 71.9,
        "71.9": 71.9,
        " 6,45E1 ": 64.5,
        ",5": 0.5,
        "7,": 7.0,
        "1e308": 1e308,
    }
    invalid_inputs = [
        "1.234,5",
        "-",
        "> 80",
        "70%",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        ",",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(spark, parsing.to_double("x", decimal_comma=True), expected)
        == expected
    )


def test_to_double_can_reject_commas_and_padding(spark):
    expected = {"71.9": 71.9, "71,9": None, " 71.9": None, "71.9\n": None}
    assert (
        evaluate_expression(spark, parsing.to_double("x", padded=False), expected)
        == expected
    )


def test_to_timestamp_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2026-03-02T10:00:00.123456+00:00": utc(2026, 3, 2, 10, 0, 0, 123456),
        "2026-03-02T10:00:00.1234569Z": utc(2026, 3, 2, 10, 0, 0, 123456),
        "2026-03-02T10:00:00-0330": utc(2026, 3, 2, 13, 30),
        "2026-03-02T10:00:00": utc(2026, 3, 2, 10),
        "2026-03-02T10:00+03": utc(2026, 3, 2, 7),
        "2026-03-02T10:00": utc(2026, 3, 2, 10),
        "20260302T100000Z": utc(2026, 3, 2, 10),
        "2026-03-02T10:00:00,5Z": utc(2026, 3, 2, 10, 0, 0, 500000),
        "20260302T10-03": utc(2026, 3, 2, 13),
        "2026-W10-1T10:30": utc(2026, 3, 2, 10, 30),
        "2026061T1030": utc(2026, 3, 2, 10, 30),
    }
    expected |= dict.fromkeys(
        ["2026-366T10:00", "2025-W53-1T10:00", "20260230T10", "20260302T2500"]
    )
    expected |= dict.fromkeys(
        ["2026-03-02", "2026", "2026-02-30T10:00:00Z", "now", "", None]
    )
    assert evaluate_expression(spark, parsing.to_timestamp("x"), expected) == expected


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        utc(2026, 3, 2, 23, 59, 59, 999999): date(2026, 3, 2),
        utc(2026, 3, 3): date(2026, 3, 3),
        utc(1969, 12, 31, 23): date(1969, 12, 31),
    }
    assert (
        evaluate_expression(spark, parsing.utc_date("x"), expected, "timestamp")
        == expected
    )


def test_difference_matches_decimal_half_up_rounding(spark):
    values = [Decimal(thousandths) / 1000 for thousandths in range(60_000, 80_000, 7)]
    expected = {
        float(value): float(
            (value - Decimal("70.1")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for value in values
    }
    expected |= {None: None, 1e308: 1e308}
    assert (
        evaluate_expression(spark, metrics.difference("x", "70.1D"), expected, "double")
        == expected
    )


def test_small_negative_difference_rounds_to_positive_zero(spark):
    assert (
        str(
            evaluate_expression(
                spark, metrics.difference("x", "70"), [69.999], "double"
            )[69.999]
        )
        == "0.0"
    )


@pytest.mark.parametrize(
    "values, mean",
    [
        ([0.1, 0.2, 0.3, 0.02], 0.16),
        ([-0.01, -0.02], -0.02),
        ([None], None),
        ([1e300] * 2, 1e300),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, values, mean):
    df = create_df(spark, "x double", [(value,) for value in values]).repartition(3)
    assert exact_means(df, [], {"mean": "x"}, 2).first().mean == mean


def test_pearson_of_constant_column_is_null_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id", "0.1D AS flat", "-2 * id AS down"
    )
    actual = df.selectExpr(
        metrics.pearson("id", "flat"), metrics.pearson("id", "down")
    ).first()
    assert tuple(actual) == (None, pytest.approx(-1))


@pytest.mark.parametrize("value", ["d'Oeste \\ `x`", 0.1, -1e-300, 7, None])
def test_literals_and_identifiers_round_trip_through_sql(spark, value):
    df = spark.sql(f"SELECT {literal(value)} AS {identifier('a.`b')}")
    assert (df.columns, df.first()[0]) == (["a.`b"], value)


def test_exact_mean_of_large_values_is_order_independent(spark):
    orderings = list(enumerate(permutations([1e30, 3.0, -1e30, 2e9])))
    df = create_df(
        spark,
        "k int, x double",
        [(key, x) for key, values in orderings for x in values],
    )
    assert {
        mean for _, mean in collect_tuples(exact_means(df, ["k"], {"mean": "x"}, 2))
    } == {500000000.75}
