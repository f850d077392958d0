"""Second loads, restarts, empty and clean inputs, interrupted writes, and malformed payloads."""

from __future__ import annotations

import base64
import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from orderlake.functions.changes import base64_cents, is_json_object, parse_payload, payload_value
from orderlake.operators.quality import QualityGateError
from orderlake.operators.requests import parse_requests
from orderlake.operators.uploads import repaired_uploads, upload_file_date
from orderlake.plans import batch, changes, pipeline, quality
from orderlake.session import read_version, table_versions
from orderlake.sources.storage import append_snapshot

UPLOAD = ("file_name string, line_no int, order_id string, customer_name string, product_name string, "
          "quantity string, price string, order_date string")


def _uploads(spark, root, *rows):
    """Made-up upload lines of (file, order id, quantity)."""
    lines = [(f, i + 2, order, "Ann", "Mug", quantity, "3.50", "2026-02-01 10:00:00")
             for i, (f, order, quantity) in enumerate(rows)]
    spark.createDataFrame(lines, UPLOAD).write.mode("overwrite").parquet(f"{root}/order_uploads.parquet")
    return root


def test_a_second_load_keeps_earlier_orders(spark, work):
    a = _uploads(spark, f"{work}/a", ("store_1/2026-02-01.csv", "7", "1"))
    b = _uploads(spark, f"{work}/b", ("store_1/2026-02-02.csv.gz", "8", "2"))
    for root in (a, b, a, b):
        merged = quality.merge_uploads_into_orders(spark, root, f"{work}/orders", f"{work}/screening")
    assert sorted(merged.select("order_id", "quantity").collect()) == [(7, 1), (8, 2)]


def test_clean_and_all_rejected_uploads(spark, work):
    clean = _uploads(spark, f"{work}/clean", ("store_1/2026-02-01.csv", "7", "1"))
    assert quality.quarantine_upload_rows(spark, clean).count() == 0
    bad = _uploads(spark, f"{work}/bad", ("store_1/2026-02-01.csv", "7", "none"))
    assert quality.merge_uploads_into_orders(spark, bad).count() == 0


def test_gated_load_takes_only_passing_files(spark, work):
    good, bad = "store_1/2026-02-01.csv", "store_2/2026-02-01.csv"
    root = _uploads(spark, work, (good, "7", "1"), (good, "8", "1"), (bad, "9", "1"), (bad, "10", "-1"))
    rows = {r.file_name: tuple(r)[1:] for r in quality.load_uploads(spark, root, f"{work}/load").collect()}
    assert rows == {good: ("LOADED", 0, 2, 0, 2), bad: ("FAILED", 1, 0, 0, 0)}
    assert spark.read.parquet(f"{work}/load/reports/v=1").where("status = 'FAIL'").count() == 1


def test_loads_in_turn_keep_their_own_reports_and_quarantine(spark, work):
    """A faulty file, then another one, then the first corrected."""
    first, other = "store_1/2026-02-01.csv", "store_2/2026-02-02.csv"
    out = f"{work}/load"

    def load(name, *rows):
        # Only the name rule of the screening rejects a blank product, so the file itself passes its gate.
        root = _uploads(spark, f"{work}/{name}", *rows)
        lines = spark.read.parquet(f"{root}/order_uploads.parquet").withColumn(
            "product_name", F.when(F.col("order_id") > 100, " ").otherwise(F.col("product_name")))
        lines = spark.createDataFrame(lines.collect(), UPLOAD)
        lines.write.mode("overwrite").parquet(f"{root}/order_uploads.parquet")
        done = {r.file_name: tuple(r)[1:] for r in quality.load_uploads(spark, root, out).collect()}
        left = read_version(spark, f"{out}/quarantine").select("file_name", "raw_order_id").collect()
        return done, sorted(map(tuple, left))

    assert load("a", (first, "1", "1"), (first, "101", "1")) == ({first: ("LOADED", 0, 1, 1, 1)}, [(first, "101")])
    assert load("b", (other, "2", "1"), (other, "102", "1")) == (
        {other: ("LOADED", 0, 1, 1, 1)}, [(first, "101"), (other, "102")])
    assert load("c", (first, "1", "5"), (first, "3", "1")) == ({first: ("LOADED", 0, 2, 0, 2)}, [(other, "102")])
    assert load("d", (other, "2", "-1"), (other, "103", "1")) == ({other: ("FAILED", 1, 0, 0, 1)}, [(other, "102")])
    orders = read_version(spark, f"{out}/orders").select("order_id", "quantity").collect()
    assert sorted(map(tuple, orders)) == [(1, 5), (2, 1), (3, 1)]
    assert table_versions(spark, f"{out}/reports") == [1, 2, 3, 4]
    failed = [spark.read.parquet(f"{out}/reports/v={v}").where("status = 'FAIL'").count() for v in (1, 2, 3, 4)]
    assert failed == [0, 0, 0, 1]


def test_a_clean_screening_leaves_no_earlier_rejections(spark, work):
    bad = _uploads(spark, f"{work}/bad", ("store_1/2026-02-01.csv", "7", "none"))
    clean = _uploads(spark, f"{work}/clean", ("store_1/2026-02-01.csv", "7", "1"))
    assert [quality.quarantine_upload_rows(spark, root, f"{work}/out").count() for root in (bad, clean)] == [1, 0]


def test_repaired_uploads(spark):
    good = ("7", "Ann", "Mug", "1", "3.50", "2026-02-01 10:00:00")
    cases = [  # made-up upload fields: what is typed, and the values they become
        ({"order_id": " #12 "}, (12, 1, 3.5)), ({"quantity": "2.0"}, (7, 2, 3.5)), ({"price": "€12.50"}, (7, 1, 12.5)),
        ({"price": "1,299.00"}, (7, 1, 1299.0)), ({"price": "€ 12,50"}, (7, 1, 12.5)), ({"price": "€1,299,000.5"}, (7, 1, 1299000.5)),
        ({"order_date": "31/01/2026 10:15"}, (7, 1, 3.5)), ({"order_id": "#9", "quantity": "3.00", "price": "12,50"}, (9, 3, 12.5)),
        # One of two faults can't be repaired, or none.
        ({"order_id": "#9", "quantity": "many"}, None), ({"quantity": "2.5"}, None), ({"quantity": "0.0"}, None), ({"price": "1,299"}, None),
        ({"price": "12,34.5"}, None), ({"price": "n/a"}, None), ({"order_date": "31/02/2026 10:15"}, None), ({"order_date": "01/31/2026 10:15"}, None),
        ({"customer_name": None, "price": "€1.00"}, None), ({"order_id": "##9"}, None)]
    names = ["order_id", "customer_name", "product_name", "quantity", "price", "order_date"]
    rows = [("f.csv", i, *(fields.get(n, v) for n, v in zip(names, good))) for i, (fields, _) in enumerate(cases)]
    found = {r.line_no: r for r in repaired_uploads(spark.createDataFrame(rows, UPLOAD)).collect()}
    assert {i: (r.order_id, r.quantity, r.price) for i, r in found.items()} == {i: c[1] for i, c in enumerate(cases) if c[1]}
    assert str(found[6].order_date) == "2026-01-31 10:15:00"


def test_upload_day_from_any_file_name(spark):
    names = [("s/2026-02-01.csv",), ("s/2026-02-01.csv.gz",), ("2026-02-31.csv",), ("orders.csv",)]
    days = spark.createDataFrame(names, "f string").select(upload_file_date(F.col("f")).cast("string")).collect()
    assert [d[0] for d in days] == ["2026-02-01", "2026-02-01", None, None]


def test_empty_source_lands_nothing_and_hides_nothing(spark, sf001, work):
    source = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    source.limit(0).write.parquet(f"{work}/in/shop_orders.parquet")
    assert batch.ingest_order_snapshot(spark, f"{work}/in").count() == 0
    append_snapshot(source.limit(5), f"{work}/run/bronze", "20260101000000")
    pipeline.run_pipeline(spark, source.limit(0), [], f"{work}/run", "20260102000000")
    assert spark.read.parquet(f"{work}/run/silver").count() == 5


def test_snapshot_label_is_the_landing_time_in_utc():
    landed = datetime(2026, 3, 28, 14, 0, 5, tzinfo=timezone(timedelta(hours=2)))
    assert batch.snapshot_label(landed) == "20260328120005"


@pytest.mark.parametrize("text, whole", [
    ('{"a": 1}', True), (' {"a": {"b": []}} \n', True), ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False),
    ('{"a": 1} x }', False), ('{"a": 1', False), ("[1]", False), ("", False), ('{"a": 1},"end"]}', False)])
def test_only_one_complete_object_counts(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string")
    assert row.select(is_json_object(F.col("t"), payload_value(parse_payload(F.col("t")), F.col("t")))).first()[0] is whole


def test_numeric_price_is_not_decoded(spark):
    def event(price):
        after = {"order_id": 1, "customer_name": "Ann", "product_name": "Mug", "quantity": 1, "price": price,
                 "order_date": None}
        return json.dumps({"before": None, "after": after, "source": {"lsn": 1, "ts_ms": 1}, "op": "c"}).encode()

    records = spark.createDataFrame(
        [(b"{}", event(1234), "t", 0, 0, datetime(2026, 1, 1), 0), (b"{}", event("AV4="), "t", 0, 1, datetime(2026, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    prices = changes.ops.decode_change_rows(records).select("price").collect()
    assert sorted((p[0] for p in prices), key=str) == [3.5, None]
    assert changes.ops.quarantine_reasons(records).select("offset", "reason").collect() == [(0, "bad_price")]


@pytest.mark.parametrize("cents", [0, -1, 350, -350, 2 ** 62, -2 ** 63])
def test_sign_padded_prices(spark, cents):
    text = base64.b64encode(cents.to_bytes(12, "big", signed=True)).decode()
    assert int(spark.range(1).select(base64_cents(F.lit(text))).first()[0]) == cents


def test_trailing_request_text_is_malformed(spark):
    good = '{"dataframe_split": {"columns": ["avg_price"], "data": [[1.5]]}}'
    rows = [("a", good), ("b", good + good), ("c", ""), ("d", None), ("e", " ")]
    reasons = parse_requests(spark.createDataFrame(rows, "request_id string, body string"), ["avg_price"])
    assert dict(reasons.select("request_id", "reason").collect()) == {
        "a": None, "b": "malformed_json", "c": "missing_body", "d": "missing_body", "e": "malformed_json"}


def test_interrupted_history_version_is_ignored(spark, sf001, work):
    records = changes.change_records(spark, sf001)
    before = changes.merge_into_history(spark, f"{work}/history", records).count()
    os.makedirs(f"{work}/history/v=2/_temporary")
    assert table_versions(spark, f"{work}/history") == [1]
    assert changes.merge_into_history(spark, f"{work}/history", records).count() == before


def test_failing_gold_fails_the_run_after_saving(spark, sf001, work):
    rows = spark.read.parquet(f"{sf001}/order_snapshots.parquet").limit(3).withColumn("price", F.lit(-5).cast("decimal(10,2)"))
    rows.write.parquet(f"{work}/order_snapshots.parquet")
    with pytest.raises(QualityGateError):
        quality.validate_gold(spark, work, f"{work}/report")
    assert spark.read.parquet(f"{work}/report").where("status = 'FAIL'").count() == 1
