"""The strict text casts against a plain-Python statement of the same rules."""

from __future__ import annotations

import base64
import re
from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from orderlake.functions.casts import text_to_double, text_to_int, text_to_utc_timestamp
from orderlake.functions.changes import base64_cents

_WS = " \t\n\r\f\x0b"
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?")


def py_int(s):
    if s is None:
        return None
    t = s.strip(_WS)
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip(_WS)
    return float(t) if _NUM.fullmatch(t) else None


def py_timestamp(s):
    if s is None:
        return None
    m = _DT.fullmatch(s.strip(_WS))
    if not m:
        return None
    y, mo, d, h, mi, sec, frac = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0")) if frac and len(frac) <= 6 else None
        if frac and micros is None:
            return "skip"
        return datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0), micros or 0)
    except ValueError:
        return None


pieces = st.sampled_from(["", " ", "\t", "+", "-", "0", "7", "42", "2147483647", "2147483648",
                          "99999999999", ".", "5", ",", "e", "E3", "€", "#", "n/a", "2.0", "1e5",
                          "12.50", "many", "1,299.00"])
number_text = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join))
dates = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, sep, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{f}",
              st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "/"]),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".123456"])),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1999, 2030), st.integers(0, 13),
              st.integers(0, 32)),
    st.sampled_from(["not a date", "", "04/01/2026 10:00", " 2026-01-04 "]))


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_casts_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(text_to_int(F.col("s")).alias("i"), text_to_double(F.col("s")).alias("d")).collect()
    for v, r in zip(values, got):
        assert r["i"] == py_int(v), v
        assert r["d"] == py_double(v), v


@settings(max_examples=25, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_date_parse_follows_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(F.unix_micros(text_to_utc_timestamp(F.col("s"))).alias("u")).collect()
    for v, r in zip(values, got):
        want = py_timestamp(v)
        if want == "skip":
            continue
        if want is None:
            assert r["u"] is None, v
        else:
            assert r["u"] == (want - datetime(1970, 1, 1)) // timedelta(microseconds=1), v


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-(2 ** 63), 2 ** 63 - 1), min_size=1, max_size=40))
def test_price_decoding_round_trips(spark, cents):
    def encode(c):
        n = max(1, ((c if c >= 0 else ~c).bit_length() + 8) // 8)
        return base64.b64encode(c.to_bytes(n, "big", signed=True)).decode()

    df = spark.createDataFrame([(encode(c),) for c in cents], "p string")
    got = [r[0] for r in df.select(base64_cents(F.col("p")).cast("decimal(21,0)")).collect()]
    assert [int(g) for g in got] == cents
