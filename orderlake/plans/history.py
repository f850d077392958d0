"""Jobs comparing snapshots over time and with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import snapshots as snap
from orderlake.operators.names import name_variants
from orderlake.operators.redaction import deleted_orders, named_copies, without_names
from orderlake.plans.batch import bronze_rows
from orderlake.session import run_dir
from orderlake.sources.storage import read_bronze, replace_snapshots, replace_table
from orderlake.sources.tables import scan_order_source


def snapshot_order_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: its rows and the orders added, removed and changed since the one before."""
    return snap.order_diffs(bronze_rows(spark, root))


def order_versions_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each order's value history as runs of consecutive unchanged snapshots."""
    return snap.order_versions(bronze_rows(spark, root))


def late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated before snapshots that did not yet hold them."""
    return snap.late_arrivals(bronze_rows(spark, root))


def newest_snapshot(bronze: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot_id.

    The label is fetched first (one value), so the filter is a literal that
    prunes partitions or row groups at the scan.
    """
    newest = bronze.agg(F.max("snapshot_id").alias("m")).first()["m"]
    return bronze.filter(F.col("snapshot_id") == F.lit(newest))


def reconcile_snapshot_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Orders added, removed or changed between the newest snapshot and the source.

    Rows of one order within a snapshot are copies, so one is kept.
    """
    newest = newest_snapshot(bronze_rows(spark, root)).dropDuplicates(["order_id"])
    return snap.reconcile(newest, scan_order_source(spark, root))


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Product names that differ only in case, spacing or Unicode form."""
    return name_variants(scan_order_source(spark, root))


def redact_deleted_orders(spark: SparkSession, root: str, bronze: str | None = None, report: str | None = None) -> DataFrame:
    """Bronze without the customer names of orders since deleted at the source.

    In the partitioned table ``bronze``, only snapshots that hold such a name are replaced, from
    a staged copy.  Without one, the redacted rows of ``order_snapshots`` are written to a table
    of their own.  ``report`` receives the number of rows redacted per snapshot."""
    work = run_dir(spark, "redact_deleted_orders")
    stored = bronze_rows(spark, root) if bronze is None else read_bronze(spark, bronze)
    deleted = replace_table(deleted_orders(stored, scan_order_source(spark, root)), f"{work}/deleted")
    counts = named_copies(stored, deleted).groupBy("snapshot_id").agg(F.count("*").alias("redacted_rows"))
    counts = replace_table(counts, report or f"{work}/report")
    if bronze is None:
        return replace_snapshots(without_names(stored, deleted), f"{work}/bronze").select(*stored.columns)
    affected = [r.snapshot_id for r in counts.collect()]  # at most one entry per landing
    if affected:
        # Staged first: a snapshot can't be read and replaced in the same step.
        staged = replace_table(without_names(stored.where(F.col("snapshot_id").isin(affected)), deleted), f"{work}/staged")
        replace_snapshots(staged, bronze)
    return read_bronze(spark, bronze).select(*stored.columns)
