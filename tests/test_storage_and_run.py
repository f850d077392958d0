"""Landing snapshots, replacing tables, the model store and the gated run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.quality import QualityGateError, gold_checks, quality_gate
from orderlake.plans import batch, demand, pipeline
from orderlake.session import path_exists
from orderlake.sources.storage import append_snapshot, read_snapshot, replace_table, scan_snapshots
from orderlake.sources.tables import scan_order_source


def test_snapshot_landing_is_idempotent(spark, sf001, work):
    src = scan_order_source(spark, sf001)
    n = src.count()
    assert append_snapshot(src, f"{work}/bronze", "20260101000000") == n
    assert append_snapshot(src, f"{work}/bronze", "20260101000000") == n
    assert scan_snapshots(spark, f"{work}/bronze").count() == n
    append_snapshot(src.limit(10), f"{work}/bronze", "20260102000000")
    bronze = scan_snapshots(spark, f"{work}/bronze")
    assert bronze.count() == n + 10
    assert read_snapshot(spark, f"{work}/bronze", "20260101000000").count() == n
    assert append_snapshot(src.limit(0), f"{work}/bronze", "20260103000000") == 0
    assert scan_snapshots(spark, f"{work}/bronze").count() == n + 10
    with pytest.raises(ValueError):
        append_snapshot(src, f"{work}/bronze", "2026-01-01")


def test_replace_table_replaces_schema(spark, work):
    replace_table(spark.range(3), f"{work}/t")
    out = replace_table(spark.range(2).select(F.col("id").cast("string").alias("name")), f"{work}/t")
    assert out.columns == ["name"] and out.count() == 2


def test_gate_saves_report_before_failing(spark, work):
    gold = spark.createDataFrame([("a", None, -1.0, 1)],
                                 "product_name string, total_quantity bigint, avg_price double, total_orders bigint")
    with pytest.raises(QualityGateError):
        quality_gate(gold_checks(gold), f"{work}/report")
    assert spark.read.parquet(f"{work}/report").filter("status = 'FAIL'").count() == 2


def test_failed_gate_keeps_gold_and_trains_nothing(spark, sf001, work):
    bad = scan_order_source(spark, sf001).withColumn(
        "price", F.when(F.col("order_id") % 7 == 0, F.lit(-10 ** 7)).otherwise(F.col("price")).cast("decimal(10,2)"))
    gold = pipeline.run_pipeline(spark, bad, [], work, "20260328120000")
    assert gold.count() > 0
    assert spark.read.parquet(f"{work}/quality_report").filter("status = 'FAIL'").count() == 1
    assert not path_exists(spark, f"{work}/models/runs")
    counts = {r["table_name"]: r["n_rows"] for r in spark.read.parquet(f"{work}/layer_counts").collect()}
    assert counts["source"] == counts["bronze"] == counts["silver"] == bad.count()


def test_training_run_record(spark, sf001):
    run = demand.train_demand_model(spark, sf001).first()
    n = batch.gold_rows(spark, sf001).count()
    assert run["model_type"] == "LinearRegression"
    assert run["n_test"] == -(-n // 5) and run["n_train"] + run["n_test"] == n
    assert run["mse"] >= 0


def test_deduplicated_run_counts_each_order_once(spark, sf001, work):
    gold = pipeline.run_pipeline(spark, scan_order_source(spark, sf001),
                                 [f"{sf001}/order_snapshots.parquet"], work, "20260328120000",
                                 dedupe=True)
    orders = scan_snapshots(spark, f"{sf001}/order_snapshots.parquet").select("order_id").union(
        scan_order_source(spark, sf001).select("order_id")).distinct().count()
    assert gold.agg(F.sum("total_orders")).first()[0] == orders
    counts = {r["table_name"]: r["n_rows"] for r in spark.read.parquet(f"{work}/layer_counts").collect()}
    assert counts["silver"] == orders and counts["bronze"] > counts["silver"]
