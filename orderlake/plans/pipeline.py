"""The whole batch run: land, conform, aggregate, gate, train."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.aggregates import product_stats
from orderlake.operators.conform import conform_orders
from orderlake.operators.dedupe import latest_per_key
from orderlake.operators.quality import QualityGateError, gold_checks, quality_gate
from orderlake.plans.batch import DEFAULT_SNAPSHOT_ID
from orderlake.plans.demand import train_model
from orderlake.schemas import BRONZE_SCHEMA
from orderlake.session import list_dirs, run_dir
from orderlake.sources.storage import append_snapshot, replace_table, scan_snapshots, write_counted
from orderlake.sources.tables import scan_order_source, table_path

log = logging.getLogger(__name__)


def run_pipeline(spark: SparkSession, source: DataFrame, bronze_tables: list[str], work: str,
                 snapshot_id: str, fail_on_gate: bool = False, dedupe: bool = False) -> DataFrame:
    """Snapshot -> silver -> gold -> gate -> train, in one application.

    ``bronze_tables`` are earlier bronze tables (read, never rewritten); the
    new snapshot lands under ``work/bronze``, where a label replaces the same
    label of an earlier table.  By default silver keeps every
    snapshot copy of an order, as the batch has always done; ``dedupe=True``
    keeps only the newest copy of each order, which removes the double
    counting of repeated full snapshots.  Gold is written before the gate,
    so a failed gate blocks only the model.  Layer row counts are written to
    ``work/layer_counts``.  Returns the stored gold rows.
    """
    landed_root = f"{work}/bronze"
    landed = append_snapshot(source, landed_root, snapshot_id)
    # Everything landed under ``work`` counts, also when this run lands nothing.
    labels = [d.split("=")[1] for d in list_dirs(spark, landed_root) if d.startswith("snapshot_id=")]
    earlier = scan_snapshots(spark, *bronze_tables).filter(~F.col("snapshot_id").isin(labels)) \
        if bronze_tables else None
    new = spark.read.schema(BRONZE_SCHEMA).parquet(landed_root) if labels else None
    parts = [p for p in (earlier, new) if p is not None]
    if not parts:
        raise ValueError("bronze is empty")
    bronze = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    if dedupe:
        bronze = latest_per_key(bronze, "order_id", "snapshot_id")
    silver, silver_rows = write_counted(conform_orders(bronze), f"{work}/silver")
    gold = replace_table(product_stats(silver), f"{work}/gold")
    gold_rows = gold.count()
    trained = False
    try:
        quality_gate(gold_checks(gold), f"{work}/quality_report")
        train_model(gold, f"{work}/models", f"{work}/train")
        trained = True
    except QualityGateError:
        log.warning("gold failed its checks; no model trained")
        if fail_on_gate:
            raise
    finally:
        bronze_rows = silver_rows if not dedupe else sum(p.count() for p in parts)
        counts = [("source", landed), ("bronze", bronze_rows), ("silver", silver_rows),
                  ("gold", gold_rows)]
        spark.createDataFrame(counts, "table_name string, n_rows bigint") \
            .coalesce(1).write.mode("overwrite").parquet(f"{work}/layer_counts")
        log.info("layer counts %s; model trained: %s", counts, trained)
    return gold


def order_analytics_run(spark: SparkSession, root: str, snapshot_id: str = DEFAULT_SNAPSHOT_ID,
                        work: str | None = None) -> DataFrame:
    """The whole batch over the source and bronze tables under ``root``."""
    work = work or run_dir(spark, "order_analytics_run")
    return run_pipeline(spark, scan_order_source(spark, root),
                        [table_path(root, "order_snapshots")], work, snapshot_id)
