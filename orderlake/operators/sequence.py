"""Per-key successor lookups that stay balanced when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import shared_dir


def with_next(df: DataFrame, key: str, order: str, value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same ``key`` in ``order``
    order (NULL for a key's last row).  ``order`` must be unique per key.

    Rows are range-partitioned on (key, order), so a key holding a large
    share of all rows spans several tasks instead of one.  Inside a task the
    successor comes from a window over (task, key); the last row of a key in
    a task takes the first row of the next non-empty task when it has the
    same key.  That boundary table has one row per task, so broadcasting it
    is bounded by the partition count.  The ranged rows are checkpointed,
    which cuts the lineage at that point.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Range bounds come from sampling, so the ranged rows are checkpointed
    # once (to the shared checkpoint folder); the window and the boundary
    # table below then read the very same partitions.
    ranged = (df.repartitionByRange(n, key, order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    w = Window.partitionBy("_part", key).orderBy(order)
    local = (ranged.withColumn(out, F.lead(value).over(w))
             .withColumn("_last", F.lead(F.lit(True)).over(w).isNull()))
    firsts = (ranged.groupBy("_part")
              .agg(F.min(F.struct(F.col(key).alias("k"), F.col(order).alias("o"),
                                  F.col(value).alias("v"))).alias("_f")))
    following = Window.orderBy("_part")
    boundary = (firsts.withColumn("_next", F.lead("_f").over(following))
                .select("_part", F.col("_next.k").alias("_next_key"),
                        F.col("_next.v").alias("_next_value")))
    joined = local.join(F.broadcast(boundary), "_part", "left")
    across = F.when(F.col("_last") & (F.col("_next_key") == F.col(key)), F.col("_next_value"))
    return (joined.withColumn(out, F.when(F.col("_last"), across).otherwise(F.col(out)))
            .drop("_part", "_last", "_next_key", "_next_value"))
