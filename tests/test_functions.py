import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.functions.casts import DEGREES, INTEGER, MONEY, OPTIONAL_INTEGER, TIME
from tallyhouse.functions.geo import EARTH_RADIUS_KM, great_circle_km
from tallyhouse.functions.money import from_cents, rounded_ratio, to_cents
from tests.helpers import collect_as_dict, settings
from tests.marketplace import frame

# (parser, valid inputs mapped to their parsed values, deliberately malformed inputs it must reject)
PARSING_CASES = {
    "time": (
        TIME,
        {
            "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
            "2020-02-29": datetime(2020, 2, 29),
            "": None,
        },
        [
            "2017",
            "2017-02-30",
            "2017-1-5",
            "2017-05-15T10:00:00",
            "2017-05-15 24:00:00",
            "2017-05-15\n",
            "now",
        ],
    ),
    "integer": (
        INTEGER,
        {"7": 7, "-2147483648": -(2**31)},
        ["", "4.0", " 4", "+4", "2147483648", "\u0664"],
    ),
    "optional integer": (OPTIONAL_INTEGER, {"0": 0, "": None}, [" ", "x"]),
    "money": (
        MONEY,
        {
            "12": Decimal(12),
            "12.505": Decimal("12.51"),
            "-0.005": Decimal("-0.01"),
            "0.00499999": Decimal(0),
        },
        ["", "12,50", "R$12", "1e3", ".5", "5.", "NaN", "99999999.995"],
    ),
    "degrees": (DEGREES, {"-23.5": -23.5, "": None}, ["Infinity", "23d"]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSING_CASES)
def test_casts_are_strict_regardless_of_ansi_mode(spark, kind, ansi):
    parser, valid, invalid = PARSING_CASES[kind]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        raw_df = frame(
            spark, [(text,) for text in [None, *valid, *invalid]], "cell string"
        )
        valid_df = raw_df.where(~parser.is_malformed("cell"))
        assert collect_as_dict(
            valid_df.withColumn("value", parser.cast("cell")), "cell", "value"
        ) == {None: None, **valid}
        with pytest.raises(Exception, match="cell is not a valid"):
            raw_df.select(parser.cast("cell")).collect()


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = Random(1)
    cents = [
        (123_449_600, 1_000_000_000),
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (5, 0),
        (10**14, 1),
    ]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.randint(-(10**6), 10**6)) for _ in range(300)
    ]
    pairs_df = frame(
        spark,
        [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents],
        "a decimal(20,2), b decimal(20,2)",
    )

    def expected_ratio(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        basis_points = math.floor(abs(quotient) * 10_000 + Fraction(1, 2))
        return Decimal(basis_points if quotient > 0 else -basis_points) / 10_000

    assert [row[0] for row in pairs_df.select(rounded_ratio("a", "b")).collect()] == [
        expected_ratio(a, b) if b else None for a, b in cents
    ]


def test_cents_round_trip_exactly(spark):
    amounts = [Decimal("99999999.99"), Decimal("-0.01"), Decimal("0.29"), None]
    df = frame(spark, [(amount,) for amount in amounts], "amount decimal(10,2)")
    assert [
        row[0] for row in df.select(from_cents(to_cents("amount"))).collect()
    ] == amounts


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        (datetime(2017, 1, 1, 18), datetime(2017, 1, 3, 9), 1),
        (datetime(2017, 1, 3, 9), datetime(2017, 1, 1, 18), -1),
        (datetime(2017, 10, 14, 12), datetime(2017, 10, 15, 12, 15), 1),
    ],
)
def test_whole_days_ignore_date_boundaries_and_dst(spark, start, end, days):
    elapsed_days = times.whole_days_between(
        times.time_literal(start), times.time_literal(end)
    )
    assert spark.range(1).select(elapsed_days).first()[0] == days


def test_timestamp_in_dst_gap_is_preserved(spark):
    timestamp = times.time_literal(datetime(2017, 10, 15, 0, 59, 59))
    df = spark.range(1).select(
        times.hour_start(timestamp),
        times.next_midnight(timestamp),
        times.month_label(timestamp),
    )
    assert tuple(df.first()) == (
        datetime(2017, 10, 15),
        datetime(2017, 10, 16),
        "2017-10",
    )


@pytest.mark.parametrize(
    "text", [None, "", "20170515", "2017-5-15", "2017-02-30", datetime(2017, 5, 15)]
)
def test_parse_day_rejects_invalid_dates(text):
    assert times.parse_day("2017-05-15") == date(2017, 5, 15)
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        times.parse_day(text)


def test_great_circle_distance(spark):
    point_type = "struct<latitude: double, longitude: double>"
    point_pairs = [
        ((0, 0), (0, 90)),
        ((12.3, 45.6), (-12.3, -134.4)),
        ((5, 5), (5, 5)),
        ((5, 5), None),
    ]
    df = frame(spark, point_pairs, f"a {point_type}, b {point_type}").select(
        great_circle_km(F.col("a"), F.col("b"))
    )
    antipodal_km = math.pi * EARTH_RADIUS_KM
    assert [row[0] for row in df.collect()] == [
        pytest.approx(antipodal_km / 2),
        pytest.approx(antipodal_km),
        0,
        None,
    ]
