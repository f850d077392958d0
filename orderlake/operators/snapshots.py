"""Comparing bronze snapshots with each other and with the source.

The per-snapshot questions are answered with one window per order over
the snapshots that hold it (orders are small groups), plus a table of the
distinct snapshot labels, which has one row per landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import snapshot_time

VALUE_COLUMNS = ["customer_name", "product_name", "quantity", "price", "order_date"]
DIGEST_COLUMNS = ["digest_1", "digest_2"]


def same_values(left: str, right: str, columns: list[str] = VALUE_COLUMNS) -> Column:
    """Null-safe equality of every one of ``columns`` between two prefixed copies."""
    out = F.lit(True)
    for c in columns:
        out = out & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def value_digests() -> list[Column]:
    """A 128-bit digest of the value columns, as two 64-bit hashes.

    Copies of an order are compared by it, so names and dates need not be
    shuffled.  Hashes skip NULLs, so whether a column is NULL is hashed too:
    else a name that moved to another column would look unchanged.
    """
    values = [v for c in VALUE_COLUMNS for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(d) for seed, d in enumerate(DIGEST_COLUMNS)]


def snapshot_sequence(bronze: DataFrame) -> DataFrame:
    """One row per snapshot: its row count, 1-based position and neighbours.

    Built from a partially aggregated count per label, so the bronze scan
    is shared with the row counts; the un-partitioned window runs over the
    small per-landing table only.
    """
    w = Window.orderBy("snapshot_id")
    return (bronze.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("seq", F.row_number().over(w))
            .withColumn("prev_id", F.lag("snapshot_id").over(w))
            .withColumn("next_id", F.lead("snapshot_id").over(w)))


def held_by_order(bronze: DataFrame, seq: DataFrame) -> DataFrame:
    """Bronze rows with their snapshot's place.

    Bronze holds no row twice and rows equal in (order_id, snapshot_id)
    would be copies, so an order has at most one row per snapshot and the
    per-order windows that follow stay small.  ``seq`` is broadcast by name:
    it has one row per landing however many orders a landing holds, but
    Spark estimates it by the size of bronze and would shuffle all of bronze
    by snapshot first, before the windows shuffle it by order.
    """
    return bronze.join(F.broadcast(seq.select("snapshot_id", "seq", "prev_id", "next_id")), "snapshot_id")


def order_diffs(bronze: DataFrame) -> DataFrame:
    """Per snapshot: rows, and orders new, removed and changed since the previous one.

    Bronze is read once.  Each row looks up the snapshot that held its order
    before; rows are then counted per pair of snapshots, and all else follows
    from those few counts.
    """
    w = Window.partitionBy("order_id").orderBy("snapshot_id")
    copies = bronze.select("order_id", "snapshot_id", *value_digests())
    lagged = copies.select("snapshot_id", *DIGEST_COLUMNS, F.lag("snapshot_id").over(w).alias("before"),
                           *[F.lag(c).over(w).alias(f"_p_{c}") for c in DIGEST_COLUMNS])
    pairs = lagged.groupBy("snapshot_id", "before").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~same_values("", "_p_", DIGEST_COLUMNS)).alias("changed"))
    # If any order was also in the previous snapshot, that is the newest one held before.
    newest = F.max(F.when(F.col("before") < F.col("snapshot_id"), F.struct("before", "n", "changed")))
    per = pairs.groupBy("snapshot_id").agg(F.sum("n").alias("rows"), newest.alias("last"))
    landings = Window.orderBy("snapshot_id")
    per = per.select("snapshot_id", "rows", "last", F.lag("rows", 1, 0).over(landings).alias("rows_before"),
                     F.lag("snapshot_id").over(landings).alias("previous"))
    follows = F.col("last.before") == F.col("previous")
    stayed = F.when(follows, F.col("last.n")).otherwise(0)
    return per.select("snapshot_id", "rows", (F.col("rows") - stayed).alias("new_orders"),
                      (F.col("rows_before") - stayed).alias("removed_orders"),
                      F.when(follows, F.col("last.changed")).otherwise(0).alias("changed_orders"))


def order_versions(bronze: DataFrame) -> DataFrame:
    """Runs of consecutive holding snapshots with unchanged values, per order.

    Only the first row of each run is kept.  The run ends at the snapshot before
    the next run's first row, or at the newest one that holds the order.  All
    windows share one sort by order and snapshot.
    """
    held = held_by_order(bronze, snapshot_sequence(bronze))
    w = Window.partitionBy("order_id").orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    copies = held.select("order_id", "snapshot_id", "seq", "quantity", "price", *value_digests())
    lagged = copies.select(
        "*", F.last("snapshot_id").over(whole).alias("_newest"),
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in ["snapshot_id", "seq", *DIGEST_COLUMNS]])
    starts = ~F.coalesce(F.col("_p_seq") == F.col("seq") - 1, F.lit(False)) | ~same_values("", "_p_", DIGEST_COLUMNS)
    ended = F.coalesce(F.lead("_p_snapshot_id").over(w), "_newest")
    return lagged.where(starts).select("order_id", F.col("snapshot_id").alias("first_snapshot_id"),
                                       ended.alias("last_snapshot_id"), "quantity", "price")


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Orders dated before snapshots that did not yet hold them.

    ``missed_snapshots`` counts landings at or after the order's date and
    before its first snapshot.  An order is late if the landing before its first one
    already was; only for those are the landings, one array entry each, counted.
    """
    landings = bronze.select("snapshot_id").distinct().select("snapshot_id", snapshot_time(F.col("snapshot_id")).alias("_landed"))
    # One row per landing, so the unpartitioned window stays small.
    previous = landings.where("_landed IS NOT NULL").select(
        F.col("snapshot_id").alias("first_snapshot_id"), "_landed", F.lag("_landed").over(Window.orderBy("_landed")).alias("_before"))
    times = landings.agg(F.collect_set("_landed")).scalar()
    first = (bronze.groupBy("order_id")
             .agg(F.min("snapshot_id").alias("first_snapshot_id"),
                  F.min_by("order_date", "snapshot_id").alias("order_date")))
    late = first.join(previous, "first_snapshot_id").where(F.col("order_date") <= F.col("_before")).withColumn("_times", times)
    missed = F.size(F.filter("_times", lambda t: (t >= F.col("order_date")) & (t < F.col("_landed"))))
    return late.select("order_id", "order_date", "first_snapshot_id", missed.cast("bigint").alias("missed_snapshots"))


def reconcile(snapshot: DataFrame, source: DataFrame) -> DataFrame:
    """Orders added, removed or changed between a snapshot and the source."""
    s = snapshot.select("order_id", *[F.col(c).alias(f"a_{c}") for c in VALUE_COLUMNS],
                        F.lit(True).alias("_in_snapshot"))
    t = source.select("order_id", *[F.col(c).alias(f"b_{c}") for c in VALUE_COLUMNS],
                      F.lit(True).alias("_in_source"))
    both = s.withColumn("a_quantity", F.col("a_quantity").cast("bigint")).join(
        t.withColumn("b_quantity", F.col("b_quantity").cast("bigint")), "order_id", "full_outer")
    status = (F.when(F.col("_in_snapshot").isNull(), F.lit("only_in_source"))
              .when(F.col("_in_source").isNull(), F.lit("only_in_snapshot"))
              .when(~same_values("a_", "b_"), F.lit("changed")))
    return both.select("order_id", status.alias("status")).filter(F.col("status").isNotNull())
