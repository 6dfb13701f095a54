"""Generated texts parse in Spark exactly as a plain-Python restatement of the rules.

The texts, junk included, are made up by the generators below.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_money, parse_timestamp

WS = " \t\n\x0b\x0c\r"
MONEY = re.compile(r"-?[0-9]+(\.[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?")


def money_expected(text):
    if text is None:
        return None
    s = text.strip(WS)
    if not MONEY.fullmatch(s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def stamp_expected(text):
    if text is None:
        return None
    s = text.strip(WS)
    if not STAMP.fullmatch(s):
        return None
    try:
        if len(s) == 10:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        return dt.datetime.strptime(s.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


pad = st.sampled_from(["", " ", "\t", "  ", " \t"])
digits = st.text("0123456789", min_size=1, max_size=12)
decimal_text = st.builds(
    lambda p1, sign, a, frac, p2: f"{p1}{sign}{a}{frac}{p2}",
    pad,
    st.sampled_from(["", "-"]),
    digits,
    st.one_of(st.just(""), st.builds(lambda f: "." + f, st.text("0123456789", min_size=1, max_size=8))),
    pad,
)
junk = st.sampled_from(["", "NaN", "n/a", "-", "free", "12,50", "1e3", ".5", "5.", "+3", "--1", "1.2.3"])
money_texts = st.lists(st.one_of(decimal_text, junk, st.none()), min_size=1, max_size=60)

two = st.integers(0, 99).map(lambda i: f"{i:02d}")
stamp_text = st.builds(
    lambda p1, y, m, d, sep, hh, mm, ss, p2: f"{p1}{y:04d}-{m}-{d}{'' if sep is None else sep + hh + ':' + mm + ':' + ss}{p2}",
    pad,
    st.one_of(st.just(0), st.integers(0, 9999)),
    st.integers(0, 13).map(lambda i: f"{i:02d}"),
    st.integers(0, 32).map(lambda i: f"{i:02d}"),
    st.sampled_from([None, " ", "T", "/"]),
    st.integers(0, 25).map(lambda i: f"{i:02d}"),
    two,
    two,
    pad,
)
stamp_texts = st.lists(st.one_of(stamp_text, st.sampled_from(["", "N/A", "16/03/2021 08:35", "not a date"]), st.none()), min_size=1, max_size=60)

CHECK = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@CHECK
@given(money_texts)
def test_money_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_money(F.col("s"))).collect()]
    assert got == [money_expected(t) for t in texts]


@CHECK
@given(stamp_texts)
def test_timestamp_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [stamp_expected(t) for t in texts]
