"""Helpers shared by the corpus operators: tables, stored steps, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.session import run_dir, ship_package

# Rows per Arrow batch.  Texts can be very long, so batches stay small and a
# Python worker never holds more than a few hundred texts.
TEXT_BATCH_ROWS = "256"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make the package importable in Python workers and keep text batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH_ROWS)


def with_text_columns(df: DataFrame, fields: str, build: Callable[[], Callable[[list], list]],
                      text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from the whole texts of column ``text``.

    ``fields`` declares the new columns; existing columns of those names are
    replaced.  ``build`` makes, once per task, the function from a list of
    texts (None where null) to one sequence per new column.  The columns in
    ``keep`` (default: all) pass through as Arrow data, untouched.
    """
    prepare(df.sparkSession)
    new = StructType.fromDDL(fields)
    lower = {f.name.lower() for f in new}
    passed = [c for c in (df.columns if keep is None else keep) if c.lower() not in lower]
    source = df.select(F.col(text).alias("_text"), *passed)
    schema = StructType([source.schema[i + 1] for i in range(len(passed))] + list(new))
    types = [f.type for f in to_arrow_schema(new)]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            made = compute(batch.column(0).to_pylist())
            arrays = [pa.array(values, kind) for values, kind in zip(made, types)]
            yield pa.RecordBatch.from_arrays(batch.columns[1:] + arrays, names)

    return source.mapInArrow(run, schema)


def beside_own_columns(docs: DataFrame, made: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` keeps of ``docs``, with its columns unchanged.

    Columns of ``docs`` with names that the stage itself makes (``made``) are set aside meanwhile."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in made}
    kept = stage(docs.withColumnsRenamed(aside))
    return kept.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts lineage on storage that outlives any executor, and each step
    that reads the result sees the same rows.  With ``free_shuffles``, the
    shuffle files of this step go as soon as it is written, so the disk holds
    those of one step at a time.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles).lower() if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Component of each node: (node, component), component being its least node.

    ``edges`` has long columns ``a`` and ``b``.  Alternating star contractions
    (every node's neighbours move to its least neighbour) run as joins and
    aggregates, so a hub with very many neighbours is never gathered into one
    row.  Each round is stored; rounds end when the edges no longer change.
    Nodes without an edge to another node do not appear.
    """
    least = F.least
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(edges.join(lowest, "a").select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest).where("a <> b").distinct())
        edges = stored(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.groupBy("a").agg(F.min("b").alias("component")).select(
                F.col("a").alias("node"), "component").union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
    raise RuntimeError("components did not settle")
