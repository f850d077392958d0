"""Snapshots, cancelled sales and hourly sales from small change events worked out by hand."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timezone
from decimal import Decimal

from orderlake.operators import changes as ops
from orderlake.plans import changes
from orderlake.schemas import CHANGE_RECORD_SCHEMA
from orderlake.session import list_dirs
from orderlake.sources.storage import write_snapshots

MONDAY = 1767571200000  # 2026-01-05 00:00 UTC
DAY = 86_400_000


def event(op: str, order: int, lsn: int, ts: int, product: str = "Mug", quantity: int | None = 1, cents: int | None = 1000) -> bytes:
    """A made-up change event."""
    price = None if cents is None else base64.b64encode(cents.to_bytes(4, "big", signed=True)).decode()
    after = {"order_id": order, "customer_name": "A", "product_name": product, "quantity": quantity, "price": price,
             "order_date": 1767571200123456}
    return json.dumps({"op": op, "source": {"lsn": lsn, "ts_ms": ts}, "before": {"order_id": order} if op == "d" else None,
                       "after": None if op == "d" else after}).encode()


def records(spark, *values: bytes | None):
    now = datetime(2026, 2, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(b"{}", v, "t", 0, i, now, 0) for i, v in enumerate(values)], CHANGE_RECORD_SCHEMA)


def snapshots(spark, *values: bytes | None):
    deciding = ops.events_by_landing(ops.usable_events(records(spark, *values)))
    landings = ops.landing_times(deciding)
    return ops.orders_at(deciding, landings) if landings else None


def test_snapshots_at_landing_times(spark):
    rows = snapshots(
        spark, event("r", 1, 10, MONDAY - DAY), event("u", 1, 20, MONDAY + DAY, quantity=5),
        event("c", 2, 30, MONDAY, quantity=2), event("d", 2, 40, MONDAY + 8 * DAY), event("d", 2, 40, MONDAY + 8 * DAY),
        # Order 3: the greater lsn was committed earlier, so the smaller one never shows.
        event("u", 3, 60, MONDAY + DAY, quantity=7), event("c", 3, 50, MONDAY + 9 * DAY, quantity=6),
        # Order 4: deleted and inserted again within one week.
        event("d", 4, 71, MONDAY + DAY), event("c", 4, 72, MONDAY + 2 * DAY, quantity=9), None, b"{oops",
        event("c", 5, 80, MONDAY + 20 * DAY)).collect()
    assert sorted((r.snapshot_id, r.order_id, r.quantity) for r in rows) == [
        ("20260105000000", 1, 1), ("20260105000000", 2, 2),
        ("20260112000000", 1, 5), ("20260112000000", 2, 2), ("20260112000000", 3, 7), ("20260112000000", 4, 9),
        ("20260119000000", 1, 5), ("20260119000000", 3, 7), ("20260119000000", 4, 9)]
    assert {(r.price, r.order_date) for r in rows} == {(Decimal("10.00"), datetime(2026, 1, 5, 0, 0, 0, 123456))}


def test_first_and_last_landing(spark):
    """A landing lies after the earliest event, not at it, and may lie at the latest."""
    assert snapshots(spark, event("c", 1, 1, MONDAY), event("u", 1, 2, MONDAY + DAY)) is None
    rows = snapshots(spark, event("c", 1, 1, MONDAY), event("u", 1, 2, MONDAY + 7 * DAY, quantity=3)).collect()
    assert [(r.snapshot_id, r.quantity) for r in rows] == [("20260112000000", 3)]
    assert snapshots(spark, None) is None


def test_a_snapshot_built_again_is_replaced(spark, work):
    first = snapshots(spark, event("c", 1, 1, MONDAY - DAY), event("c", 2, 2, MONDAY - DAY), event("u", 1, 3, MONDAY + 7 * DAY))
    assert write_snapshots(first, f"{work}/bronze").count() == 4
    again = snapshots(spark, event("c", 1, 1, MONDAY - DAY, quantity=8), event("u", 1, 3, MONDAY + DAY))
    assert write_snapshots(again, f"{work}/bronze").count() == 1
    stored = spark.read.parquet(f"{work}/bronze").selectExpr("CAST(snapshot_id AS STRING)", "order_id", "quantity").collect()
    assert sorted(map(tuple, stored)) == [("20260105000000", 1, 8), ("20260112000000", 1, 1), ("20260112000000", 2, 1)]


def test_cancelled_sales(spark):
    found = ops.cancelled_sales(ops.usable_events(records(
        spark, event("c", 1, 1, 0, quantity=2), event("u", 1, 2, 0, "Cup", 3), event("d", 1, 9, 0), event("d", 1, 9, 0),
        event("c", 2, 3, 0, "Cup"), event("c", 3, 4, 0, "Cup", None, None), event("d", 3, 5, 0),
        event("c", 4, 6, 0), event("d", 4, 7, 0), event("c", 4, 8, 0), event("d", 5, 10, 0)))).collect()
    assert list(map(tuple, found)) == [("Cup", 2, 3, 30.0, 2 / 3)]


def test_history_rewrites_only_touched_ranges(spark, work):
    def merge(*values):
        found = changes.merge_into_history(spark, f"{work}/history", records(spark, *values), orders_per_range=10)
        return {(r.order_id, r.lsn, r.quantity, r.valid_to and r.valid_to.day) for r in ops.history_versions(found).collect()}

    def ranges(version):
        return {d for d in list_dirs(spark, f"{work}/history/v={version}")}

    assert merge(None, b"broken") == set()
    first = merge(event("c", 1, 10, MONDAY), event("c", 25, 11, MONDAY, quantity=4), event("c", 2, 12, MONDAY))
    assert first == {(1, 10, 1, None), (25, 11, 4, None), (2, 12, 1, None)} and ranges(1) == {"range=0", "range=2"}
    second = merge(event("d", 25, 30, MONDAY + 2 * DAY), event("u", 25, 20, MONDAY + DAY, quantity=5), event("c", 25, 11, MONDAY, quantity=4))
    assert second == {(1, 10, 1, None), (25, 11, 4, 6), (25, 20, 5, 7), (2, 12, 1, None)} and ranges(2) == {"range=2"}
