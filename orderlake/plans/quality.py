"""Quality jobs over uploads, silver and gold, and the upload load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.conform import conform_uploads as conform_upload_rows
from orderlake.operators.quality import (gold_checks, quality_gate, save_report, silver_report,
                                         upload_constraint_rules, upload_report, upload_row_rules)
from orderlake.operators.uploads import ORDER_COLUMNS, RAW_COLUMNS, classify_uploads, merge_by_key, repaired_uploads
from orderlake.plans.batch import gold_rows, silver_rows
from orderlake.session import read_version, run_dir, write_version
from orderlake.sources.tables import read_table


def upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store upload rows as loaded: every field as text."""
    return read_table(spark, root, "order_uploads")


def conform_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows conformed to typed silver columns; no row dropped."""
    return conform_upload_rows(upload_rows(spark, root))


def _one_rule(spark: SparkSession, root: str, name: str) -> DataFrame:
    rules = [r for r in upload_row_rules() if r.name == name]
    return upload_report(upload_rows(spark, root), rules)


def check_price_positive(spark: SparkSession, root: str) -> DataFrame:
    """Expectation 'price > 0' on upload rows (NULL and NaN violate)."""
    return _one_rule(spark, root, "price > 0")


def check_quantity_positive(spark: SparkSession, root: str) -> DataFrame:
    """Expectation 'quantity > 0' on upload rows (NULL violates)."""
    return _one_rule(spark, root, "quantity > 0")


def check_order_id_present(spark: SparkSession, root: str) -> DataFrame:
    """Expectation 'order_id is not null' on conformed upload rows."""
    return _one_rule(spark, root, "order_id is not null")


def check_timestamp_valid(spark: SparkSession, root: str) -> DataFrame:
    """Expectation 'timestamp format valid' on the raw order_date text."""
    return _one_rule(spark, root, "timestamp format valid")


def check_source_contract(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows against the source table's declared constraints."""
    return upload_report(upload_rows(spark, root), upload_constraint_rules())


def upload_quality_report(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Every order-row rule on the uploads in one scan; the report is saved
    and returned.  ``load_uploads`` gates on it."""
    report = report or run_dir(spark, "upload_quality_report")
    return save_report(upload_report(upload_rows(spark, root)), report)


def silver_quality_report(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """The order-row rules on silver built from all snapshots; uniqueness
    counts every extra snapshot copy.  The report is saved and returned."""
    report = report or run_dir(spark, "silver_quality_report")
    return save_report(silver_report(silver_rows(spark, root)), report)


def validate_gold(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """The three gold checks in one read of gold; the report is saved and
    returned.  When a check fails, the run fails after saving."""
    report = report or run_dir(spark, "gold_quality_report")
    return quality_gate(gold_checks(gold_rows(spark, root)), report)


def quarantine_upload_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected upload rows with the first rule each breaks.

    The uploads are classified in one pass and stored once under ``out``; each screening is a
    version of its own, so no row of an earlier one is left in it.
    """
    out = out or run_dir(spark, "upload_screening")
    return rejected_uploads(screen_uploads(upload_rows(spark, root), out)).select("file_name", "line_no", "reason")


def screen_uploads(uploads: DataFrame, out: str) -> DataFrame:
    """Upload rows classified by ``classify_uploads``, stored as the next screening under ``out``."""
    return write_version(classify_uploads(uploads), out)


def accepted_uploads(screened: DataFrame) -> DataFrame:
    """Accepted, conformed upload rows of a screening."""
    return screened.where("reason IS NULL").select("file_name", "line_no", *ORDER_COLUMNS)


def rejected_uploads(screened: DataFrame) -> DataFrame:
    """Rejected upload rows of a screening, raw text and reason."""
    return screened.where("reason IS NOT NULL").select("file_name", "line_no", *(f"raw_{c}" for c in RAW_COLUMNS), "reason")


def merge_uploads_into_orders(spark: SparkSession, root: str, orders: str | None = None,
                              screening: str | None = None) -> DataFrame:
    """Upsert accepted upload rows into the orders table keyed by order_id.

    ``orders`` is a versioned table: matched orders are updated, new ones inserted and
    all others kept, in a new version that counts only once it is complete.
    """
    work = run_dir(spark, "upload_merge")
    screened = screen_uploads(upload_rows(spark, root), screening or f"{work}/screening")
    return merge_into_orders(spark, orders or f"{work}/orders", accepted_uploads(screened))


def merge_into_orders(spark: SparkSession, orders: str, accepted: DataFrame) -> DataFrame:
    """Merge accepted upload rows into the versioned table ``orders`` and return it."""
    return write_version(merge_by_key(read_version(spark, orders), accepted), orders)


def repair_upload_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected upload rows that pass once fields only written another way are rewritten.

    They are stored in a table of their own, ready to merge."""
    work = run_dir(spark, "upload_repair")
    rejected = rejected_uploads(screen_uploads(upload_rows(spark, root), f"{work}/screening"))
    raw = rejected.select("file_name", "line_no", *(F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS))
    return write_version(repaired_uploads(raw), out or f"{work}/repaired")


def load_uploads(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load each store file behind the quality gate; one row per file with what became of it.

    Every rule is judged on each file's rows alone and the reports are saved first, each
    load's as a version of ``work/reports``.  A file that fails any rule loads nothing.  Rows of
    the others are screened: the accepted ones are merged into ``work/orders``, and the rejected
    ones take the place of those that ``work/quarantine`` holds of the same files.
    """
    work = work or run_dir(spark, "upload_load")
    uploads = upload_rows(spark, root)
    report = write_version(upload_report(uploads, by=("file_name",)).coalesce(1), f"{work}/reports")
    files = report.groupBy("file_name").agg(F.count_if(F.col("status") == "FAIL").alias("failed_checks"))
    passed = files.where("failed_checks = 0").select("file_name")
    screened = screen_uploads(uploads.join(passed, "file_name", "left_semi"), f"{work}/screening")
    accepted, rejected = accepted_uploads(screened), rejected_uploads(screened)
    quarantined = read_version(spark, f"{work}/quarantine")
    others = [] if quarantined is None else [quarantined.join(passed, "file_name", "left_anti")]
    write_version(reduce(DataFrame.unionByName, others, rejected), f"{work}/quarantine")
    orders = merge_into_orders(spark, f"{work}/orders", accepted)

    def per_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count("*").alias(name))

    counts = [per_file(accepted, "merged_rows"), per_file(rejected, "rejected_rows"), per_file(orders, "current_orders")]
    for part in counts:
        files = files.join(part, "file_name", "left")
    return files.select(
        "file_name", F.when(F.col("failed_checks") == 0, "LOADED").otherwise("FAILED").alias("status"), "failed_checks",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("merged_rows", "rejected_rows", "current_orders")))
