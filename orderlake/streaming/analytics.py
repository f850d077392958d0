"""From raw change events to a trained demand model, continued run after run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.aggregates import product_stats
from orderlake.operators.changes import quarantine_reasons
from orderlake.operators.demand import FEATURE
from orderlake.operators.quality import QualityGateError, gold_checks, quality_gate
from orderlake.plans.demand import train_model
from orderlake.session import run_dir
from orderlake.sources.models import ModelStore
from orderlake.sources.storage import replace_table
from orderlake.sources.tables import table_path
from orderlake.streaming.jobs import read_current_orders, run_apply_order_changes, run_stream_to_bronze
from orderlake.streaming.sources import read_change_stream

log = logging.getLogger(__name__)


def run_quarantine(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append records that can't be applied to ``table``, with their bytes and the first rule each breaks."""
    writer = (quarantine_reasons(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_change_analytics(stream: DataFrame, work: str) -> DataFrame:
    """Take in the records that ``stream`` holds beyond the last run, then rebuild gold and train on it.

    Everything is kept under ``work``: the bronze change log, the quarantine, the current orders,
    gold, the quality report, and the models.  The three tables fed by the stream
    have a checkpoint each, so a run that broke off between them is made good by the next one.
    Gold is written before it is judged; if a check fails, no model is trained and the
    predictions are NULL.
    """
    started = [run_stream_to_bronze(stream, f"{work}/change_log", f"{work}/checkpoints/change_log"),
               run_quarantine(stream, f"{work}/quarantine", f"{work}/checkpoints/quarantine"),
               run_apply_order_changes(stream, f"{work}/current_orders", f"{work}/checkpoints/current_orders")]
    for query in started:
        query.awaitTermination()  # raises what stopped the query
    spark = stream.sparkSession
    gold = replace_table(product_stats(read_current_orders(spark, f"{work}/current_orders")), f"{work}/gold")
    try:
        quality_gate(gold_checks(gold), f"{work}/quality_report")
    except QualityGateError:
        log.warning("gold failed its checks; no model trained")
        return gold.withColumn("prediction", F.lit(None).cast("double"))
    train_model(gold, f"{work}/models", run_dir(spark, "change_analytics_training"))
    return gold.withColumn("prediction", ModelStore(spark, f"{work}/models").line().predict(F.col(FEATURE)))


def change_analytics_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Gold over the orders rebuilt from all change events, with each product's predicted demand.

    Called again with the same ``work``, it continues after the last record processed."""
    return run_change_analytics(read_change_stream(spark, table_path(root, "order_change_records")),
                                work or run_dir(spark, "change_analytics_run"))
