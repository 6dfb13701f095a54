import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.parsing import (
    normalize_text,
    parse_int,
    parse_money,
    parse_money_or_zero,
    parse_timestamp,
    round_mean,
    zero_pad,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_timestamp_rule(spark):
    # Made-up texts, several deliberately malformed.
    values = ["2020-01-02 03:04:05", " 2020-01-02T03:04:05\t", "2020-01-02", "2021-02-30 00:00:00", "0000-00-00 00:00:00", "16/03/2021 08:35", "", " ", "N/A", None, "not a date"]
    got = one_col(spark, values, parse_timestamp)
    assert got[:3] == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2)]
    assert got[3:] == [None] * 8


def test_money_rule_rounds_half_away_from_zero(spark):
    # Made-up texts, several deliberately malformed.
    values = ["49.9", "49", "12,50", "", "NaN", "n/a", "-", "free", "-447.515", "0.005", "0.00499999", " 3.14159 ", None]
    got = one_col(spark, values, parse_money)
    assert got == [Decimal("49.90"), Decimal("49.00"), None, None, None, None, None, None, Decimal("-447.52"), Decimal("0.01"), Decimal("0.00"), Decimal("3.14"), None]
    zero = one_col(spark, ["12,50", None, "7.1"], parse_money_or_zero)
    assert zero == [Decimal("0.00"), Decimal("0.00"), Decimal("7.10")]


def test_integer_text(spark):
    assert one_col(spark, ["40", "40.0", "?", "n/a", None, " 7 "], parse_int) == [40, 40, None, None, None, 7]


def test_zero_pad_never_truncates(spark):
    assert one_col(spark, ["1310", "01310", "1234567", None, "44012 "], zero_pad) == ["01310", "01310", "1234567", None, "44012 "]


def test_normalize_text_keeps_inner_spaces(spark):
    assert one_col(spark, ["  Belatu  Alta\t", "QA ", None], normalize_text) == ["belatu  alta", "qa", None]


def test_round_mean_is_exact(spark):
    # 0.00499975 rounds to 0.00 even though avg() on decimals would round to 0.005 first.
    df = spark.createDataFrame([(Decimal("0.0199990000"), 4), (Decimal("-0.05"), 2), (Decimal("0.05"), 2), (None, 0)], "s decimal(20,10), n long")
    got = [r[0] for r in df.select(round_mean(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [Decimal("0.00"), Decimal("-0.03"), Decimal("0.03"), None]


def test_hour_start_ignores_session_time_zone(spark):
    from orderlake.functions.parsing import hour_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2020, 3, 8, 2, 30),)], "t timestamp_ntz")
        assert df.select(hour_start("t")).collect()[0][0] == dt.datetime(2020, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
