"""Bronze snapshots and the replace-style silver and gold tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import BRONZE_SCHEMA, ORDER_COLUMNS

log = logging.getLogger(__name__)


def to_bronze(df: DataFrame, snapshot_id: str) -> DataFrame:
    """Source rows labelled with their snapshot, quantity widened to bigint."""
    return df.select(
        F.lit(snapshot_id).alias("snapshot_id"),
        *[F.col(c).cast(BRONZE_SCHEMA[c].dataType).alias(c) for c in ORDER_COLUMNS])


def append_snapshot(df: DataFrame, root: str, snapshot_id: str) -> int:
    """Land one full copy of the source under ``root/snapshot_id=<id>``.

    Other snapshots stay untouched; landing the same id again replaces only
    that partition (dynamic overwrite), so a retry never doubles rows.  An
    empty source writes no partition.  Returns the number of rows landed.
    """
    if len(snapshot_id) != 14 or not snapshot_id.isdigit():
        raise ValueError(f"snapshot_id must be 14 digits yyyyMMddHHmmss, got {snapshot_id!r}")
    obs = Observation("landed")
    landed = to_bronze(df, snapshot_id).observe(obs, F.count(F.lit(1)).alias("rows"))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(root))
    rows = int(obs.get["rows"])
    log.info("landed %d rows in snapshot %s", rows, snapshot_id)
    return rows


def write_snapshots(rows: DataFrame, root: str) -> DataFrame:
    """Land rows of several snapshots at once, each under ``root/snapshot_id=<id>``; returns what was landed.

    Only the snapshots that ``rows`` holds are replaced.  Rows are dealt by snapshot into files
    of even size, so a large snapshot is written by several tasks."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])
    obs = Observation("snapshots")
    (typed.hint("rebalance", "snapshot_id").observe(obs, F.collect_set("snapshot_id").alias("ids"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(root))
    ids = sorted(obs.get["ids"])
    log.info("landed snapshots %s", ids)
    if not ids:
        return rows.sparkSession.createDataFrame([], BRONZE_SCHEMA)
    return (rows.sparkSession.read.schema(BRONZE_SCHEMA).parquet(root).where(F.col("snapshot_id").isin(ids))
            .select(*BRONZE_SCHEMA.fieldNames()))


def replace_snapshots(rows: DataFrame, root: str) -> DataFrame:
    """Write bronze rows as they are, with all their columns, in place of the snapshots they belong to; returns the table."""
    (rows.hint("rebalance", "snapshot_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(root))
    return read_bronze(rows.sparkSession, root)


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str) -> DataFrame:
    """One landed snapshot, with its label as a column."""
    return (spark.read.schema(BRONZE_SCHEMA).option("basePath", root)
            .parquet(f"{root.rstrip('/')}/snapshot_id={snapshot_id}")
            .select(*BRONZE_SCHEMA.fieldNames()))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A bronze table, flat or partitioned by ``snapshot_id``, read with its
    stored types (the conform step casts)."""
    return spark.read.parquet(path)


def scan_snapshots(spark: SparkSession, *paths: str) -> DataFrame:
    """Every snapshot under the given bronze tables as one bag of rows.

    Copies of an order from different snapshots all stay (``UNION ALL``).
    A read error fails the job.
    """
    frames = [read_bronze(spark, p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def replace_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows and schema, then return the stored table.

    Returning the stored rows lets callers preview or count the result
    without recomputing the plan that produced it.
    """
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Replace a table and report how many rows were written, in one pass."""
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    stored = replace_table(observed, path, fmt)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s", rows, path)
    return stored, rows


def scan_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current silver table (no time travel)."""
    return spark.read.format(fmt).load(path)


def scan_gold(spark: SparkSession, path: str) -> DataFrame:
    """The gold table, for validation and training; a read error fails the job."""
    return spark.read.parquet(path)
