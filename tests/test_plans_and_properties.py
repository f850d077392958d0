"""Plan shape and partitioning-independence of the main operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import changes as change_ops
from orderlake.operators.aggregates import product_stats
from orderlake.operators.conform import conform_orders
from orderlake.operators.dedupe import latest_per_key
from orderlake.operators.quality import upload_report
from orderlake.operators.sequence import with_next
from orderlake.operators.snapshots import VALUE_COLUMNS
from orderlake.plans import batch, changes, demand, history, quality
from tests.compare import diff, rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_has_one_exchange_and_a_pruned_scan(spark, sf001):
    plan = _plan(batch.gold_rows(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<order_id:bigint,product_name:string,quantity:bigint,price:decimal(10,2)>" in plan
    assert "Python" not in plan


def test_upload_report_scans_once(spark, sf001):
    plan = _plan(quality.upload_report(quality.upload_rows(spark, sf001)))
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def test_change_payload_parsed_once(spark, sf001):
    plan = _plan(changes.apply_order_changes(spark, sf001))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_latest_per_key_is_idempotent(spark, sf001):
    once = latest_per_key(batch.bronze_rows(spark, sf001), "order_id", "snapshot_id")
    twice = latest_per_key(once, "order_id", "snapshot_id")
    assert diff(rows_of_spark(once), rows_of_spark(twice)) is None
    assert once.count() == once.select("order_id").distinct().count()


def test_report_rows_follow_rule_order(spark, sf001):
    names = [r["check_name"] for r in upload_report(quality.upload_rows(spark, sf001)).collect()]
    assert names[:4] == ["price > 0", "quantity > 0", "order_id is not null", "timestamp format valid"]
    assert names[4] == "order_id unique" and len(names) == 13


def test_duplicate_bronze_rows_count_once_per_snapshot(spark, sf001):
    bronze = batch.bronze_rows(spark, sf001)
    doubled = bronze.unionByName(bronze.filter(F.col("order_id") % 2 == 0))
    silver = conform_orders(doubled, keep=["snapshot_id"]).dropDuplicates()
    a = product_stats(silver, ["snapshot_id", "product_name"])
    b = batch.product_stats_by_snapshot(spark, sf001)
    assert diff(rows_of_spark(a), rows_of_spark(b)) is None


def test_history_merged_in_parts_equals_one_pass(spark, sf001):
    records = changes.change_records(spark, sf001)
    first = records.filter(F.col("offset") % 3 != 0)
    later = records.filter(F.col("offset") % 3 == 0)
    stored = change_ops.merge_history(None, change_ops.history_events(later))
    merged = change_ops.merge_history(stored, change_ops.history_events(first))
    again = change_ops.merge_history(merged, change_ops.history_events(first))
    whole = change_ops.order_history(records)
    assert diff(rows_of_spark(change_ops.history_versions(merged)), rows_of_spark(whole)) is None
    assert diff(rows_of_spark(change_ops.history_versions(again)), rows_of_spark(whole)) is None


def test_history_job_merges_into_versions(spark, sf001, work):
    records = changes.change_records(spark, sf001)
    changes.merge_into_history(spark, f"{work}/h", records.filter(F.col("partition") == 0))
    changes.merge_into_history(spark, f"{work}/h", records.filter(F.col("partition") != 0))
    got = change_ops.history_versions(spark.read.parquet(f"{work}/h/v=2"))
    assert diff(rows_of_spark(got), rows_of_spark(change_ops.order_history(records))) is None


def test_next_value_with_a_hot_key(spark):
    rows = [(1, i, float(i)) for i in range(0, 3000, 3)]
    rows += [(k, 1, None) for k in range(2, 60)] + [(k, 5, 5.0) for k in range(2, 60, 2)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    got = {(r["k"], r["o"]): r["n"] for r in with_next(df, "k", "o", "v", "n", partitions=7).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        mine = sorted((o, v) for kk, o, v in rows if kk == k)
        for (o, _), nxt in zip(mine, mine[1:] + [(None, None)]):
            expected[(k, o)] = nxt[1]
    assert got == expected


def test_reconcile_lists_each_order_once(spark, sf001):
    out = history.reconcile_snapshot_with_source(spark, sf001)
    assert out.count() == out.select("order_id").distinct().count()


def test_bronze_is_scanned_once(spark, sf001):
    assert _plan(history.snapshot_order_diff(spark, sf001)).count("FileScan") == 1
    # The split reads stored gold only.
    assert not any("order_snapshots" in f for f in demand.demand_holdout_split(spark, sf001).inputFiles())


def test_order_versions_shuffle_bronze_by_order_only(spark, sf001):
    # No table is small enough to be broadcast by its estimated size, as with a large bronze.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(history.order_versions_from_snapshots(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning(order_id") == 1


@pytest.mark.parametrize("job, shuffled", [
    (history.snapshot_order_diff, []), (history.order_versions_from_snapshots, ["quantity", "price"])])
def test_snapshot_history_shuffles_only_the_values_it_returns(spark, sf001, job, shuffled):
    above, exchange, below = _plan(job(spark, sf001)).partition("Exchange hashpartitioning(order_id")
    assert exchange and "customer_name" in below
    assert [c for c in VALUE_COLUMNS if c in above] == shuffled


def test_order_versions_sort_bronze_once(spark, sf001):
    assert _plan(history.order_versions_from_snapshots(spark, sf001)).count("Sort [order_id") == 1
