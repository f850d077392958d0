"""Hand-checked edge cases for the aggregate, the checks, decoding and the model."""

from __future__ import annotations

import base64
import math
from datetime import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.changes import base64_cents, decode_price
from orderlake.operators.aggregates import product_stats
from orderlake.operators.changes import apply_changes, decode_change_rows, flag_malformed, inspect_events
from orderlake.operators.conform import conform_uploads
from orderlake.operators.quality import gold_checks, upload_report
from orderlake.operators.requests import rejected_requests, request_prices
from orderlake.operators.snapshots import late_arrivals, order_diffs, order_versions
from orderlake.operators.uploads import classify_uploads, merge_by_key


def test_product_stats_semantics(spark):
    rows = [(1, "Laptop", 1, 1000.0), (2, "Laptop", 3, 500.0),
            (3, "Mouse", 2, 20.0), (3, "Mouse", 2, 20.0), (None, "Mouse", 1, None),
            (4, "Monitor", None, 300.0), (5, None, 4, 50.0)]
    df = spark.createDataFrame(rows, "order_id int, product_name string, quantity int, price double")
    got = {r["product_name"]: tuple(r)[1:] for r in product_stats(df).collect()}
    assert got == {"Laptop": (4, 750.0, 2), "Mouse": (5, 20.0, 2),
                   "Monitor": (None, 300.0, 1), None: (4, 50.0, 1)}


def _gold(spark, prices):
    return spark.createDataFrame([(f"p{i}", 1, p, 1) for i, p in enumerate(prices)],
                                 "product_name string, total_quantity bigint, avg_price double, total_orders bigint")


def _checks(df):
    return {r["check_name"]: (r["status"], r["violations"], r["message"]) for r in gold_checks(df).collect()}


def test_gold_range_bounds(spark):
    assert _checks(_gold(spark, [0.0, 100000.0]))["Price Range Check"][0] == "PASS"
    bad = _checks(_gold(spark, [-0.01, 100000.01, None, float("nan")]))["Price Range Check"]
    assert bad == ("FAIL", 4, "Found 4 invalid prices!")


def test_gold_null_quantity_fails(spark):
    g = spark.createDataFrame([("a", None, 1.0, 1)], "product_name string, total_quantity bigint, avg_price double, total_orders bigint")
    assert _checks(g)["Null Check"] == ("FAIL", 1, "NULL values detected in total_quantity column.")


@pytest.mark.parametrize("text,value", [
    ("AA==", 0.00), ("B9A=", 20.00), ("f/8=", 327.67), ("AIAA", 327.68), ("Aknw", 1500.00),
    ("AlQL4/8=", 99999999.99), ("/w==", -0.01), ("/av0HAE=", -99999999.99),
    ("a b", None), ("!!!", None), ("", None), (None, None)])
def test_price_decoding(spark, text, value):
    got = spark.createDataFrame([(text,)], "p string").select(decode_price(F.col("p"))).first()[0]
    assert got == value


def test_price_decoding_round_trip(spark):
    cents = [0, 1, -1, 127, 128, -128, -129, 32767, 32768, -32768, 99999999, 2 ** 40 + 7, -(2 ** 40)]

    def encode(c):
        n = max(1, ((c if c >= 0 else ~c).bit_length() + 8) // 8)
        return base64.b64encode(c.to_bytes(n, "big", signed=True)).decode()

    df = spark.createDataFrame([(encode(c), c) for c in cents], "p string, c long")
    for r in df.select(decode_price(F.col("p")).alias("d"), "c").collect():
        assert r["d"] == r["c"] / 100


def _records(spark, values):
    rows = [(None if v is None else v.encode() if isinstance(v, str) else v, 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())


def test_change_event_screening(spark):
    # Change events made up for the test.
    events = [
        '{"op":"c","after":{"order_id":1,"product_name":"Laptop","price":"AYaf","quantity":2,"order_date":1769100723000000},"source":{"lsn":10}}',
        '{"op":"r","after":{"order_id":2,"product_name":"Mouse","price":"B9A="},"source":{"lsn":5}}',
        '{"op":"u","after":{"order_id":1,"product_name":"Laptop","price":"Aknw","quantity":3},"source":{"lsn":11}}',
        '{"op":"d","before":{"order_id":2},"after":null,"source":{"lsn":12}}',
        '{"op":"c","after":null}', '{"op":"c","after":{}}', '{"after":{"order_id":9}}',
        None, '{oops', b'\xff\xfe\x00garbled', 'null', '', '{"op":"c","after":{"order_id":3}} x',
    ]
    recs = _records(spark, events)
    kept = inspect_events(recs).collect()
    assert sorted((r["op"], r["order_id"]) for r in kept) == [("c", 1), ("r", 2)]
    flags = {r["offset"]: r["is_malformed"] for r in flag_malformed(recs).collect()}
    assert [flags[i] for i in range(len(events))] == [False] * 7 + [False, True, True, True, True, True]
    decoded = {r["order_id"]: r for r in decode_change_rows(recs).collect()}
    assert decoded[1]["price"] == 999.99 and decoded[2]["price"] == 20.0
    assert decoded[1]["order_date"].isoformat().startswith("2026-01-22T16:52:03")
    state = {r["order_id"]: r for r in apply_changes(recs).collect()}
    assert list(state) == [1] and state[1]["quantity"] == 3 and state[1]["price"] == 1500.0


def test_upload_conforming(spark):
    # Upload rows made up for the test.
    rows = [("f/2026-01-01.csv", 2, " 8000123 ", "A", "P", " 2 ", "12.5", "2026-01-04 03:08:16"),
            ("f/2026-01-01.csv", 3, "#8000123", "A", "P", "2.0", "1,299.00", "2026-02-30 10:00:00"),
            ("f/2026-01-01.csv", 4, "", "A", "P", "many", "€12.50", "04/01/2026 10:00"),
            ("f/2026-01-01.csv", 5, "99999999999", "A", "P", "-1", "n/a", "2026-01-04T03:08:16.5"),
            ("f/2026-01-01.csv", 6, None, None, None, None, None, None),
            ("f/2026-01-01.csv", 7, "+5", "A", "P", "0", "1e3", "2026-01-04")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, order_id string, customer_name string, "
                                     "product_name string, quantity string, price string, order_date string")
    got = {r["line_no"]: r for r in conform_uploads(df).collect()}
    assert (got[2]["order_id"], got[2]["quantity"], got[2]["price"]) == (8000123, 2, 12.5)
    assert got[2]["order_date"].isoformat() == "2026-01-04T03:08:16"
    assert (got[3]["order_id"], got[3]["quantity"], got[3]["price"], got[3]["order_date"]) == (None,) * 4
    assert (got[4]["order_id"], got[4]["quantity"], got[4]["price"]) == (None, None, None)
    assert (got[5]["order_id"], got[5]["quantity"]) == (None, -1)
    assert got[5]["order_date"].isoformat() == "2026-01-04T03:08:16.500000"
    assert (got[7]["order_id"], got[7]["price"]) == (5, 1000.0)
    reasons = {r["line_no"]: r["reason"] for r in classify_uploads(df).collect()}
    assert reasons == {2: None, 3: "order_id", 4: "order_id", 5: "order_id", 6: "order_id", 7: "quantity"}
    report = {r["check_name"]: r["violations"] for r in upload_report(df).collect()}
    assert report["timestamp format valid"] == 2 and report["order_id is not null"] == 4
    assert report["order_id unique"] == 0 and report["quantity > 0"] == 5


def test_report_skips_rules_of_missing_columns(spark):
    df = spark.createDataFrame([("1", "2")], "order_id string, quantity string")
    names = [r["check_name"] for r in upload_report(df).collect()]
    assert names == ["quantity > 0", "order_id is not null", "order_id unique", "order_id not null",
                     "quantity not null"]


def test_request_rules(spark):
    # Scoring requests made up for the test.
    bodies = {
        "ok_split": '{"dataframe_split": {"columns": ["avg_price"], "data": [[50], [100.5]]}}',
        "ok_records": '{"dataframe_records": [{"avg_price": 500}]}',
        "missing": None, "blank": "  ", "truncated": '{"dataframe_split": {"columns"',
        "both": '{"dataframe_split": {}, "dataframe_records": []}', "neither": '{"x": 1}',
        "columns": '{"dataframe_split": {"columns": ["price"], "data": [[1]]}}',
        "no_price": '{"dataframe_records": [{"price": 1}]}',
        "empty": '{"dataframe_split": {"columns": ["avg_price"], "data": []}}',
        "text": '{"dataframe_split": {"columns": ["avg_price"], "data": [["12"]]}}',
        "null": '{"dataframe_records": [{"avg_price": null}]}',
        "wide": '{"dataframe_split": {"columns": ["avg_price"], "data": [[1, 2]]}}',
    }
    df = spark.createDataFrame([(k, b) for k, b in bodies.items()], "request_id string, body string") \
        .withColumn("received_at", F.current_timestamp()).withColumn("content_type", F.lit("application/json"))
    reasons = {r["request_id"]: r["reason"] for r in rejected_requests(df, ["avg_price"]).collect()}
    assert reasons == {"missing": "missing_body", "blank": "malformed_json", "truncated": "malformed_json",
                       "both": "unknown_format", "neither": "unknown_format", "columns": "wrong_columns",
                       "no_price": "wrong_columns", "empty": "empty_data", "text": "bad_value",
                       "null": "bad_value", "wide": "bad_value"}
    prices = sorted((r["request_id"], r["position"], r["avg_price"])
                    for r in request_prices(df, ["avg_price"]).collect())
    assert prices == [("ok_records", 0, 500.0), ("ok_split", 0, 50.0), ("ok_split", 1, 100.5)]


def test_snapshot_history_by_hand(spark):
    # Snapshot rows made up for the test: order 1 changes in s3, is missing in
    # s4 and returns unchanged in s5; order 2 appears in s3 dated before s1.
    s = ["20260101000000", "20260102000000", "20260103000000", "20260104000000", "20260105000000"]
    d1, d2 = dt(2026, 1, 1, 0, 0), dt(2025, 12, 31, 12, 0)
    a = ("C", "P", 1, Decimal("1.00"), d1)
    b = ("C", "P", 2, Decimal("1.00"), d1)
    rows = [(s[0], 1, *a), (s[1], 1, *a), (s[2], 1, *b), (s[4], 1, *b),
            (s[2], 2, "D", "Q", 1, Decimal("2.00"), d2), (s[3], 2, "D", "Q", 1, Decimal("2.00"), d2),
            (s[4], 3, "E", None, 1, Decimal("3.00"), None)]
    bronze = spark.createDataFrame(rows, "snapshot_id string, order_id bigint, customer_name string, "
                                         "product_name string, quantity bigint, price decimal(10,2), "
                                         "order_date timestamp_ntz")
    diffs = {r["snapshot_id"]: tuple(r)[1:] for r in order_diffs(bronze).collect()}
    assert diffs == {s[0]: (1, 1, 0, 0), s[1]: (1, 0, 0, 0), s[2]: (2, 1, 0, 1),
                     s[3]: (1, 0, 1, 0), s[4]: (2, 2, 1, 0)}
    versions = sorted(tuple(r) for r in order_versions(bronze).collect())
    assert versions == [(1, s[0], s[1], 1, Decimal("1.00")), (1, s[2], s[2], 2, Decimal("1.00")),
                        (1, s[4], s[4], 2, Decimal("1.00")), (2, s[2], s[3], 1, Decimal("2.00")),
                        (3, s[4], s[4], 1, Decimal("3.00"))]
    late = [tuple(r) for r in late_arrivals(bronze).collect()]
    assert late == [(2, d2, s[2], 2)]


def test_snapshots_show_every_kind_of_change(spark):
    # Values made up for the test; each differs from the one before in one respect.
    day = dt(2026, 1, 1, 0, 0)
    values = [("Ann", None, 1, Decimal("1.00"), day), (None, "Ann", 1, Decimal("1.00"), day),
              (None, "ann", 1, Decimal("1.00"), day), (None, "ann ", 1, Decimal("1.00"), day),
              ("", "ann ", 1, Decimal("1.00"), day), ("a", "nn ", 1, Decimal("1.00"), day),
              ("a", "nn ", 100, Decimal("1.00"), day), ("a", "nn ", 1, Decimal("100.00"), day),
              ("a", "nn ", 1, Decimal("100.01"), day), ("a", "nn ", 1, Decimal("100.01"), day.replace(microsecond=1)),
              ("a", "nn ", 1, Decimal("100.01"), None), ("a", "nn ", None, Decimal("100.01"), None),
              ("a", "nn ", None, None, None), (None,) * 5]
    # Order 1 changes at every landing, order 2 never does, and order 3 has NULL values only.
    rows = [(f"202601{i:02}000000", order, *v) for i, own in enumerate(values, 1)
            for order, v in ((1, own), (2, values[0]), (3, (None,) * 5))]
    bronze = spark.createDataFrame(rows, "snapshot_id string, order_id bigint, customer_name string, "
                                         "product_name string, quantity bigint, price decimal(10,2), "
                                         "order_date timestamp_ntz")
    assert [tuple(r)[1:] for r in order_diffs(bronze).orderBy("snapshot_id").collect()] == [
        (3, 3, 0, 0)] + [(3, 0, 0, 1)] * (len(values) - 1)
    first, last = rows[0][0], rows[-1][0]
    want = [(1, s, s, *v[2:4]) for (s, order, *v) in rows if order == 1] + [
        (2, first, last, 1, Decimal("1.00")), (3, first, last, None, None)]
    assert [tuple(r) for r in order_versions(bronze).orderBy("order_id", "first_snapshot_id").collect()] == want
    # A row that comes twice is counted twice and is no change, but it starts a version of its own.
    twice = order_diffs(bronze.union(bronze)).orderBy("snapshot_id").collect()
    assert [(r["rows"], r["changed_orders"]) for r in twice] == [(6, 0)] + [(6, 1)] * (len(values) - 1)
    again = order_versions(bronze.union(bronze)).where("order_id = 3").orderBy("first_snapshot_id", "last_snapshot_id")
    ids = [s for s, order, *_ in rows if order == 3]
    assert [tuple(r)[1:3] for r in again.collect()] == [(first, first), *zip(ids, ids[1:]), (last, last)]


def test_upload_merge_order(spark):
    # Upload rows made up for the test: order 7 re-sent in later files.
    cols = ("order_id int, customer_name string, product_name string, quantity int, price double, "
            "order_date timestamp, file_name string, line_no int")
    rows = [(7, "A", "P", 1, 1.0, None, "store_0002/2026-01-05.csv", 9),
            (7, "A", "P", 2, 1.0, None, "store_0001/2026-01-06.csv", 2),
            (7, "A", "P", 3, 1.0, None, "store_0001/2026-01-06.csv", 3),
            (8, "B", "Q", 1, 2.0, None, "store_0001/2026-01-06.csv", 4),
            (8, "B", "Q", 5, 2.0, None, "store_0009/2026-01-06.csv", 1)]
    df = spark.createDataFrame(rows, cols)
    got = {r["order_id"]: r["quantity"] for r in merge_by_key(None, df).collect()}
    assert got == {7: 3, 8: 5}
    first, second = df.filter("line_no IN (9, 2)"), df.filter("line_no NOT IN (9, 2)")
    merged = merge_by_key(merge_by_key(None, second), first)
    assert {r["order_id"]: r["quantity"] for r in merged.collect()} == got


def test_eight_byte_prices_decode_exactly(spark):
    values = [-(2 ** 55), -(2 ** 63), 2 ** 63 - 1, -1]
    texts = [base64.b64encode(v.to_bytes(8, "big", signed=True)).decode() for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [int(r[0]) for r in df.select(base64_cents(F.col("p"))).collect()] == values
