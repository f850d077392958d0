"""Batch jobs over the order change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.casts import wall_clock_as_utc
from orderlake.operators import changes as ops
from orderlake.operators.aggregates import product_stats
from orderlake.operators.fields import event_layouts, layout_fields
from orderlake.schemas import BRONZE_SCHEMA
from orderlake.session import list_dirs, run_dir, table_versions
from orderlake.sources.storage import replace_table, write_snapshots
from orderlake.sources.tables import read_table, scan_order_source


def change_records(spark: SparkSession, root: str) -> DataFrame:
    """The change records as read from the message log."""
    return read_table(spark, root, "order_change_records")


def inspect_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and snapshot reads with order id, product and still-encoded price."""
    return ops.inspect_events(change_records(spark, root))


def flag_malformed_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its op and whether its payload is not one JSON object."""
    return ops.flag_malformed(change_records(spark, root))


def decode_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept inserts and snapshot reads decoded to typed silver rows."""
    return ops.decode_change_rows(change_records(spark, root))


def apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current orders rebuilt by replaying every change event."""
    return ops.apply_changes(change_records(spark, root))


def product_stats_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Gold statistics over the current orders rebuilt from the change events."""
    return product_stats(ops.apply_changes(change_records(spark, root)))


# Orders whose ids lie in one range of the history table.  Ids rise with time, and changes mostly
# concern recent orders, so a merge touches few ranges.
ORDERS_PER_RANGE = 10_000_000


def _newest_ranges(spark: SparkSession, history: str) -> dict[int, str]:
    """Where the newest finished copy of each range of the history table lies."""
    return {int(folder.split("=")[1]): f"{history}/v={version}/{folder}" for version in table_versions(spark, history)
            for folder in list_dirs(spark, f"{history}/v={version}") if folder.startswith("range=")}


def merge_into_history(spark: SparkSession, history: str, records: DataFrame,
                       orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """Merge change records into the history table at ``history`` and return all its rows.

    The table is kept by range of order ids, which must stay as wide as at the first merge.
    Each merge writes, as version ``v=<n>``, only the ranges that the records touch; of each range
    the newest finished version counts, so a failed merge leaves the table as it was.
    """
    in_range = F.floor(F.col("order_key") / F.lit(orders_per_range))
    entries = replace_table(ops.history_events(records), f"{run_dir(spark, 'history_entries')}/entries")
    touched = {r[0] for r in entries.select(in_range).distinct().collect()}
    ranges = _newest_ranges(spark, history)
    old = [path for number, path in ranges.items() if number in touched]
    merged = ops.merge_history(spark.read.parquet(*old) if old else None, entries)
    if touched:
        versions = table_versions(spark, history)
        # A static overwrite marks the version as finished; a dynamic one would not.
        (merged.withColumn("range", in_range).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("range").parquet(f"{history}/v={versions[-1] + 1 if versions else 1}"))
        ranges = _newest_ranges(spark, history)
    return spark.read.schema(merged.schema).parquet(*ranges.values()) if ranges else merged


def order_history_from_changes(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Each order's versions with their validity periods, merged into a history table."""
    history = history or run_dir(spark, "order_history")
    return ops.history_versions(merge_into_history(spark, history, change_records(spark, root)))


def quarantine_change_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records that cannot be applied, stored with raw bytes and reason."""
    out = out or run_dir(spark, "change_quarantine")
    ops.quarantine_reasons(change_records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "reason")


def duplicate_change_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once, with copies and redelivery delay."""
    return ops.duplicate_deliveries(change_records(spark, root))


def change_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per commit day and op: events and how far append time lags commit time."""
    return ops.capture_lag(change_records(spark, root))


def reconcile_changes_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose rebuilt change state differs from the source table.

    Names compare byte for byte, quantity as numbers, price as cents and
    order_date as the same wall-clock value; NULL equals NULL.
    """
    state = ops.apply_changes(change_records(spark, root)).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_name").alias("c_customer_name"),
        F.col("product_name").alias("c_product_name"),
        F.col("quantity").cast("bigint").alias("c_quantity"),
        F.round(F.col("price") * 100).cast("bigint").alias("c_cents"),
        F.col("order_date").alias("c_order_date"))
    source = scan_order_source(spark, root).select(
        "order_id",
        F.col("customer_name").alias("s_customer_name"),
        F.col("product_name").alias("s_product_name"),
        F.col("quantity").cast("bigint").alias("s_quantity"),
        (F.col("price") * 100).cast("bigint").alias("s_cents"),
        wall_clock_as_utc(F.col("order_date")).alias("s_order_date"),
        F.lit(True).alias("_in_source"))
    state = state.withColumn("_in_changes", F.lit(True))
    both = state.join(source, "order_id", "full_outer")
    same = F.lit(True)
    for c in ("customer_name", "product_name", "quantity", "cents", "order_date"):
        same = same & F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}"))
    status = (F.when(F.col("_in_source").isNull(), F.lit("only_in_changes"))
              .when(F.col("_in_changes").isNull(), F.lit("only_in_source"))
              .when(~same, F.lit("changed")))
    return both.select("order_id", status.alias("status")).filter(F.col("status").isNotNull())


def snapshots_from_changes(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Weekly bronze snapshots rebuilt from the change events, without copying the source.

    Each is landed under its landing time; other snapshots under ``bronze`` stay, and one
    built again is replaced.  Returns the rows of the snapshots built."""
    bronze = bronze or run_dir(spark, "bronze_from_changes")
    deciding = replace_table(ops.events_by_landing(ops.usable_events(change_records(spark, root))),
                             f"{run_dir(spark, 'snapshots_from_changes')}/events")
    landings = ops.landing_times(deciding)
    if not landings:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return write_snapshots(ops.orders_at(deciding, landings), bronze)


def cancelled_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and value each product lost to deleted orders."""
    return ops.cancelled_sales(ops.usable_events(change_records(spark, root)))


def change_event_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field path and JSON type in the change events, with its records and first and last time."""
    layouts = replace_table(event_layouts(change_records(spark, root)), f"{run_dir(spark, 'change_event_fields')}/layouts")
    return layout_fields(layouts)
