"""Event fields, customers, forecasts, promotion and redaction, against small cases and plain Python."""

from __future__ import annotations

import json
import statistics
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import customers as cu
from orderlake.operators.customers import bought_together, product_buyers, purchases, weekly_retention
from orderlake.operators.fields import event_layouts, layout_fields
from orderlake.plans import demand, history
from orderlake.plans.batch import product_stats_by_snapshot
from orderlake.sources.storage import replace_snapshots, replace_table
from orderlake.streaming.analytics import change_analytics_run

BRONZE = ("snapshot_id string, order_id long, customer_name string, product_name string, quantity long, "
          "price decimal(10,2), order_date timestamp_ntz")


def test_fields_at_any_depth_with_changed_types(spark):
    events = ['{"a": {"b": {"c": {"d": 1}}, "x": null}}', '{"a": {"b": "text"}, "a.b": "text"}', '{"a": [{"hidden": 1}], "A": true}',
              '{"a": {"b": {"c": {"d": 1.5}}, "x": null}}', '{}', 'no object', '[1]', None]
    rows = [(None if e is None else e.encode(), datetime(2026, 1, i + 1, tzinfo=timezone.utc)) for i, e in enumerate(events)]
    found = layout_fields(event_layouts(spark.createDataFrame(rows, "value binary, timestamp timestamp"))).collect()
    assert {(r.path, r.json_type): (r.records, r.first_seen.day, r.last_seen.day) for r in found} == {
        ("a", "object"): (3, 1, 4), ("a.b", "object"): (2, 1, 4), ("a.b.c", "object"): (2, 1, 4), ("a.b.c.d", "number"): (2, 1, 4),
        ("a.x", "null"): (2, 1, 4), ("a.b", "string"): (1, 2, 2), ("a", "array"): (1, 3, 3), ("A", "boolean"): (1, 3, 3)}
    assert len(found) == 8
    assert layout_fields(event_layouts(spark.createDataFrame([], "value binary, timestamp timestamp"))).count() == 0


def test_retention_of_names_typed_differently(spark):
    rows = [("Ann Lee", datetime(2026, 1, 11, 23, 59)), (" ann  LEE", datetime(2026, 1, 26)), ("Bo", datetime(2026, 1, 5)),
            ("Bo", datetime(2026, 1, 6)), ("Cy", datetime(2026, 1, 12)), ("Cy", None), ("never", None)]
    found = weekly_retention(spark.createDataFrame(rows, "customer_name string, order_date timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        (date(2026, 1, 5), 0, 2, 2, 1.0), (date(2026, 1, 5), 3, 2, 1, 0.5), (date(2026, 1, 12), 0, 1, 1, 1.0)]


@pytest.mark.parametrize("block", [2, 256])
def test_products_of_a_customer_with_many(spark, work, monkeypatch, block):
    monkeypatch.setattr(cu, "PRODUCTS_PER_BLOCK", block)
    baskets = {"guest": range(9), "b": (1, 2), "c": (2, 1, 8), "d": (4,)}
    rows = [(c.upper() if n % 2 else c, f"p{p}" if n % 3 else f" P{p}") for c, own in baskets.items() for n in range(3) for p in own]
    bought = replace_table(purchases(spark.createDataFrame(rows, "customer_name string, product_name string")), f"{work}/{block}/bought")
    products = replace_table(product_buyers(bought), f"{work}/{block}/products")
    found = {(r.product_a, r.product_b): (r.buyers_a, r.buyers_b, r.common_buyers, r.lift) for r in bought_together(bought, products, 4).collect()}
    buyers = {p: {c for c, own in baskets.items() if p in own} for p in range(9)}
    assert found == {(f"p{a}", f"p{b}"): (len(buyers[a]), len(buyers[b]), len(buyers[a] & buyers[b]),
                                          len(buyers[a] & buyers[b]) * 4 / (len(buyers[a]) * len(buyers[b])))
                     for a in range(9) for b in range(a + 1, 9)}


def test_forecast_does_not_see_the_tested_week(spark, work):
    def table(folder, last):
        rows = [("20260302000000", i, "A", "Mug", 10 + i % 2, Decimal(1), datetime(2026, 1, 5) + timedelta(days=7 * i)) for i in range(7)]
        rows += [("20260302000000", 90, "A", "mug ", last, Decimal(1), datetime(2026, 2, 23)), ("20260302000000", 91, "A", "new", last, Decimal(1), datetime(2026, 2, 24))]
        spark.createDataFrame(rows, BRONZE).write.parquet(f"{work}/{folder}/order_snapshots.parquet")
        return [tuple(r) for r in demand.forecast_product_demand(spark, f"{work}/{folder}").collect()]

    # The snapshot landed as the tested week ended.
    (few,), (many,) = table("few", 1), table("many", 5000)
    assert few[:3] == ("mug", date(2026, 2, 23), 1) and many[:3] == ("mug", date(2026, 2, 23), 5000)
    assert few[3] == many[3] and 10 <= few[3] <= 11


def test_redaction_replaces_only_touched_snapshots(spark, work):
    rows = [(s, i, "Same Name", "mug", 1, Decimal("2.50"), None) for s in ("20260101000000", "20260108000000") for i in (1, 2)]
    rows += [("20260115000000", 1, "Same Name", "mug", 1, Decimal("2.50"), datetime(2026, 1, 1))]
    bronze = f"{work}/bronze"
    replace_snapshots(spark.createDataFrame(rows, BRONZE).withColumn("note", F.lit("kept")), bronze)

    def run(source, report):
        spark.createDataFrame([(i, "Same Name", "mug", 1, Decimal("2.50"), None) for i in source], BRONZE.replace("snapshot_id string, ", "").replace(
            "quantity long", "quantity int")).write.parquet(f"{work}/{report}/shop_orders.parquet")
        found = history.redact_deleted_orders(spark, f"{work}/{report}", bronze, f"{work}/{report}/report")
        return {tuple(r)[:0] + (r.snapshot_id, r.order_id): (r.customer_name, r.note) for r in found.collect()}, {
            tuple(r) for r in spark.read.parquet(f"{work}/{report}/report").collect()}

    same = {(r[0], r[1]): ("Same Name", "kept") for r in rows}
    assert run([], "failed_extract") == (same, set())
    untouched = sorted(f.path for f in spark.read.format("binaryFile").load(f"{bronze}/snapshot_id=20260115000000").select("path").collect())
    redacted = {k: ("[deleted]" if k[1] == 2 else "Same Name", "kept") for k in same}
    assert run([1], "first") == (redacted, {("20260101000000", 1), ("20260108000000", 1)})
    assert run([1], "again") == (redacted, set())
    assert untouched == sorted(f.path for f in spark.read.format("binaryFile").load(f"{bronze}/snapshot_id=20260115000000").select("path").collect())


def event(order_id, lsn, op="c", product="mug", quantity=1, price="ZA=="):
    """A made-up change event; the price is one of 100 cents."""
    image = {"order_id": order_id, "customer_name": "A", "product_name": product, "quantity": quantity, "price": price, "order_date": 0}
    return json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op,
                       "source": {"lsn": lsn, "ts_ms": lsn}}).encode()
