"""Prices, sales and demand lines of single products, from small tables worked out by hand."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from orderlake.operators.prices import quartiles, unusual_prices
from orderlake.operators.sales import channel_sales
from orderlake.plans import demand

ORDER = "order_id long, product_name string, price decimal(10,2)"


def test_a_price_equal_to_a_limit_is_not_unusual(spark):
    # Quartiles 10.00 and 11.00, so the limits are 7.00 and 14.00.
    prices = ["7.00", "10.00", "10.00", "10.50", "11.00", "11.00", "14.00"]
    rows = [(i, ("mug", "Mug ")[i % 2], Decimal(p)) for i, p in enumerate(prices)] + [(90, "cup", Decimal("99.00")), (91, None, Decimal(1)), (92, "mug", None)]
    names = spark.createDataFrame([("mug", "mug"), ("Mug ", "mug"), ("cup", "cup")], "product_name string, normalized_name string")
    assert unusual_prices(spark.createDataFrame(rows, ORDER), names).count() == 0
    more = rows + [(7, "mug", Decimal("10.00")), (8, "mug", Decimal("11.00")), (9, "Mug ", Decimal("14.01")), (10, "mug", Decimal("6.99"))]
    found = unusual_prices(spark.createDataFrame(more, ORDER), names).collect()
    assert sorted(map(tuple, found)) == [(9, "Mug ", Decimal("14.01"), 10.5), (10, "mug", Decimal("6.99"), 10.5)]


def test_quartiles_are_exact_over_many_bands(spark):
    pick, rows = random.Random(3), []
    for key in range(12):
        n = pick.choice((1, 2, 3, 4, 50, 333))
        rows += [(key, pick.choice((pick.randint(-10 ** 10, 10 ** 10), pick.randint(0, 500), 99_999, 100_000))) for _ in range(n)]
    counts = spark.createDataFrame([(*r, 1) for r in rows], "key int, cents long, n long")
    for r in quartiles(counts, "key").collect():
        own = sorted(c for k, c in rows if k == r.key)
        for i, found in enumerate((r.q1, r.median, r.q3), 1):
            at = Fraction(i * (len(own) - 1), 4)
            low = int(at)
            assert found == 4 * (own[low] + (at - low) * (own[min(low + 1, len(own) - 1)] - own[low]))


def test_backtest_on_the_next_snapshot(spark):
    schema = "snapshot_id string, product_name string, total_quantity long, avg_price double, total_orders long"
    first = [("1", "a", 10, 1.0, 1), ("1", "b", 8, 2.0, 1)]  # 12 - 2 * price
    second = [("2", "a", 10, 1.0, 1), ("2", "b", 9, 2.0, 1), ("2", "new", 1, 5.0, 1)]
    assert demand.backtest_lines(spark.createDataFrame(first, schema)).count() == 0
    found = demand.backtest_lines(spark.createDataFrame(first + second + [("3", "a", 4, 3.0, 1)], schema)).orderBy("snapshot_id").collect()
    assert [tuple(r)[:2] + (r.n_products,) for r in found] == [("1", "2", 3), ("2", "3", 1)]
    # Predictions 10, 8 and 2 against 10, 9 and 1: two errors of 1.
    assert (found[0].slope, found[0].intercept, found[0].mse) == pytest.approx((-2, 12, 2 / 3))
    mean = 20 / 3
    assert found[0].r2 == pytest.approx(1 - 2 / ((10 - mean) ** 2 + (9 - mean) ** 2 + (1 - mean) ** 2))
    assert found[1].r2 == 0


def test_channels_ties_and_one_sided_products(spark):
    schema = "product_name string, quantity int, price decimal(10,2)"
    online = [("Mug", 1, Decimal(2)), ("mug", 0, Decimal(9)), ("Café", -1, Decimal(3)), ("Only  online", 2, Decimal("0.50"))]
    store = [("MUG ", 4, Decimal(1)), ("mug", 2, Decimal(1)), ("Cafe\u0301", 1, Decimal(1)), ("store", None, Decimal(1)), (None, 1, Decimal(1))]
    found = channel_sales({"online": spark.createDataFrame(online, schema), "store": spark.createDataFrame(store, schema)})
    assert found.columns == ["normalized_name", "product_name", "online_orders", "store_orders", "online_units", "store_units", "revenue"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "mug": ("mug", 2, 2, 1, 6, 8.0), "café": ("Café", 1, 1, -1, 1, -2.0), "only online": ("Only  online", 1, 0, 2, 0, 1.0),
        "store": ("store", 0, 1, 0, 0, 0.0), None: (None, 0, 1, 0, 1, 1.0)}
