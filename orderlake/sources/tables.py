"""Reading the raw tables the jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import SOURCE_TYPES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with its stored schema."""
    return spark.read.parquet(table_path(root, name))


def with_source_types(df: DataFrame) -> DataFrame:
    """The six order columns in their declared source types, in order."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SOURCE_TYPES.items()])


def scan_order_source(spark: SparkSession, root: str) -> DataFrame:
    """The whole source order table with its declared types: no filter, no
    trimming, no deduplication.  Parquet splits the scan across tasks."""
    return with_source_types(read_table(spark, root, "shop_orders"))


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              lower: int, upper: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel key ranges.

    Each task issues ``SELECT * FROM table WHERE key`` in its stride of
    ``[lower, upper)``; the first and last strides are open-ended, so every
    row is read exactly once whatever the bounds.
    """
    df = spark.read.jdbc(url=url, table=table, column=key, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    return with_source_types(df)
