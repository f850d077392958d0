"""The batch layers: extract, land, conform, aggregate, preview, count."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.aggregates import product_stats
from orderlake.operators.conform import conform_orders
from orderlake.operators.dedupe import latest_per_key
from orderlake.session import run_dir
from orderlake.sources.storage import (append_snapshot, read_snapshot, replace_table,
                                       scan_snapshots, write_counted)
from orderlake.sources.tables import scan_order_source, table_path
from orderlake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS

log = logging.getLogger(__name__)

# Landing label used when a caller names none: the time the bundled source
# extract was taken.  Scheduled runs pass ``snapshot_label(<landing time>)``.
DEFAULT_SNAPSHOT_ID = "20260328120000"


def snapshot_label(landed: datetime) -> str:
    """The label of a snapshot landed at ``landed``, as yyyyMMddHHmmss in UTC."""
    return landed.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")


# Accepted unit-price range for review, inclusive at both ends.
PRICE_RANGE = (0, 100000)


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze snapshot row of the order_snapshots table."""
    return scan_snapshots(spark, table_path(root, "order_snapshots"))


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver as conformed from all of bronze (not yet stored)."""
    return conform_orders(bronze_rows(spark, root))


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold as aggregated from silver built over all of bronze."""
    return product_stats(silver_rows(spark, root))


def deduplicated_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold over the newest copy of each order."""
    latest = latest_per_key(bronze_rows(spark, root), "order_id", "snapshot_id")
    return product_stats(conform_orders(latest))


def ingest_order_snapshot(spark: SparkSession, root: str,
                          snapshot_id: str = DEFAULT_SNAPSHOT_ID,
                          bronze: str | None = None) -> DataFrame:
    """Land a full copy of the source table as snapshot ``snapshot_id``.

    Earlier snapshots under ``bronze`` stay; the same id landed again
    replaces its partition.  Returns the landed rows, none for an empty source.
    """
    bronze = bronze or run_dir(spark, "bronze")
    if not append_snapshot(scan_order_source(spark, root), bronze, snapshot_id):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return read_snapshot(spark, bronze, snapshot_id)


def bronze_to_silver(spark: SparkSession, root: str, silver: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Conform every bronze row to silver and replace the silver table.

    Copies from different snapshots all stay; the row count (logged) equals
    bronze's.  Returns the stored silver rows.
    """
    silver = silver or run_dir(spark, "silver")
    stored, rows = write_counted(silver_rows(spark, root), silver, fmt)
    log.info("silver rows: %d", rows)
    return stored


def silver_to_gold(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Aggregate silver into per-product statistics and overwrite the gold table."""
    gold = gold or run_dir(spark, "gold")
    return replace_table(gold_rows(spark, root), gold)


def latest_order_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest bronze copy of each order (greatest snapshot_id holding it)."""
    return latest_per_key(bronze_rows(spark, root), "order_id", "snapshot_id")


def deduplicated_product_stats(spark: SparkSession, root: str,
                               gold: str | None = None) -> DataFrame:
    """Gold over the newest copy of each order; overwrites the deduplicated gold table."""
    gold = gold or run_dir(spark, "gold_deduplicated")
    return replace_table(deduplicated_gold_rows(spark, root), gold)


def product_stats_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Gold statistics as of each snapshot; each order counts once per snapshot.

    Bronze holds no row twice and rows equal in (order_id, snapshot_id)
    would be copies, so an order has one row per snapshot and a single
    partially aggregated group-by on (snapshot, product) suffices.
    """
    silver = conform_orders(bronze_rows(spark, root), keep=["snapshot_id"])
    return product_stats(silver, ["snapshot_id", "product_name"])


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of source, bronze, silver and gold for one batch run.

    Bronze rows, silver rows and gold groups come from one aggregate over
    silver (conforming drops no row, and its projection is pruned away for
    the counts), so bronze is scanned once.
    """
    source = scan_order_source(spark, root).agg(F.count(F.lit(1)).alias("n"))
    silver = silver_rows(spark, root)
    layers = silver.agg(
        F.count(F.lit(1)).alias("bronze"), F.count(F.lit(1)).alias("silver"),
        (F.count_distinct("product_name")
         + F.coalesce(F.max(F.col("product_name").isNull().cast("int")), F.lit(0))).alias("gold"))
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).cast("bigint").alias("n_rows"))
                     for name in ("bronze", "silver", "gold")])
    return (source.select(F.lit("source").alias("table_name"), F.col("n").alias("n_rows"))
            .unionAll(layers.select(F.inline(rows))))


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (NULLs first): a repeatable sample.

    Planned as a distributed top-k (each task keeps its best ``n``).
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def preview_silver(spark: SparkSession, root: str) -> DataFrame:
    """The first 5 silver rows ordered by all six columns."""
    return preview(silver_rows(spark, root), 5, SILVER_COLUMNS)


def preview_gold(spark: SparkSession, root: str) -> DataFrame:
    """The 20 gold rows with the smallest product names."""
    return preview(gold_rows(spark, root), 20, ["product_name"])


def out_of_range_rows(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose ``column`` lies outside ``[lo, hi]``; NULL and NaN count as outside.

    Written as a disjunction of simple comparisons so the scan can push it
    down and skip row groups whose statistics lie inside the range.
    """
    c = F.col(column)
    outside = c.isNull() | (c < lo) | (c > hi)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        outside = outside | F.isnan(c)
    return df.filter(outside)


def out_of_range_prices(spark: SparkSession, root: str) -> DataFrame:
    """Source orders priced outside the accepted range, for review."""
    return out_of_range_rows(scan_order_source(spark, root), "price", *PRICE_RANGE)


def weekly_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units, orders and mean price per product and order week (Monday start, UTC).

    Built from the newest copy of each order, so repeated snapshots do not
    inflate demand; orders without an order date have no week and are left
    out.  The demand curve over time that the price-only model ignores.
    """
    latest = conform_orders(latest_per_key(bronze_rows(spark, root), "order_id", "snapshot_id"))
    # The UTC calendar day of the instant, then back to its Monday; date
    # arithmetic does not depend on the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("order_date") / F.lit(86400000000)).cast("int"))
    dated = latest.filter(F.col("order_date").isNotNull()).withColumn("_day", day).withColumn(
        "week", F.date_sub(F.col("_day"), (F.dayofweek("_day") + 5) % 7))
    return dated.groupBy("week", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count("order_id").alias("orders"),
        F.avg("price").alias("avg_price"))
