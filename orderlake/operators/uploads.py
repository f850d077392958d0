"""Store uploads: screening rows for silver and merging re-sent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import trimmed
from orderlake.operators.conform import conform_uploads
from orderlake.operators.dedupe import latest_per_key
from orderlake.operators.quality import DECIMAL_10_2_MAX, NAME_MAX_LENGTH

RAW_COLUMNS = ["order_id", "customer_name", "product_name", "quantity", "price", "order_date"]
ORDER_COLUMNS = ["order_id", "customer_name", "product_name", "quantity", "price", "order_date"]


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Conformed upload rows, their raw text (``raw_*``) and the first rule each breaks.

    ``reason`` is NULL for rows fit for silver.  Rules, in order: order_id
    missing; customer_name missing or longer than 255 code points;
    product_name missing or blank; quantity missing or not above 0; price
    missing, NaN, not above 0 or beyond DECIMAL(10,2); order_date text
    present but unparseable (a missing date is accepted).  Repeated ids are
    not a reason here.
    """
    with_raw = uploads.select("*", *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS])
    typed = conform_uploads(with_raw, keep=[f"raw_{c}" for c in RAW_COLUMNS])
    price = F.col("price")
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("order_id"))
        .when(F.col("customer_name").isNull() | (F.length("customer_name") > NAME_MAX_LENGTH),
              F.lit("customer_name"))
        .when(F.col("product_name").isNull() | (trimmed(F.col("product_name")) == ""),
              F.lit("product_name"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("quantity"))
        .when(~F.coalesce((price > 0) & ~F.isnan(price) & (price <= DECIMAL_10_2_MAX), F.lit(False)),
              F.lit("price"))
        .when(F.col("raw_order_date").isNotNull() & F.col("order_date").isNull(),
              F.lit("order_date")))
    return typed.withColumn("reason", reason)


def upload_file_date(file_name):
    """The upload day, the ``yyyy-MM-dd`` in the file name; NULL without a valid one."""
    day = F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    return F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date")


def merge_by_key(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` keyed by order_id.

    Per order the version from the latest upload day wins, ties broken by
    the greater file name and then line number; matched ids are updated and
    new ids inserted.  The order in which files are merged doesn't matter.
    When a file is sent again, its new rows replace the old ones at the same
    lines.
    """
    cols = ORDER_COLUMNS + ["file_name", "line_no"]
    rows = updates.select(*cols, F.lit(1).alias("_new"))
    if current is not None:
        rows = current.select(*cols, F.lit(0).alias("_new")).unionByName(rows)
    ranked = rows.withColumn("_day", upload_file_date(F.col("file_name")))
    latest = latest_per_key(ranked, "order_id", ["_day", "file_name", "line_no", "_new"])
    return latest.select(*cols)


def repaired_fields() -> dict:
    """Raw upload fields, trimmed and rewritten where they are only written another way.

    An order id loses a leading ``#``; a quantity a fraction of zeros; a price a leading euro
    sign and commas between thousands, or gets a point for the comma before two last digits; a
    day-first date becomes year-first.  Anything else stays as typed.
    """
    def rewritten(c, *rules):
        c = trimmed(c)
        for pattern, to in rules:
            c = F.regexp_replace(c, pattern, to)
        return c

    price = trimmed(rewritten(F.col("price"), ("^€", "")))
    thousands = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+\.[0-9]*\z"
    return {
        "order_id": rewritten(F.col("order_id"), ("^#", "")),
        "quantity": rewritten(F.col("quantity"), (r"^([+-]?[0-9]+)\.0+\z", "$1")),
        "price": F.when(price.rlike(thousands), F.replace(price, F.lit(","), F.lit("")))
        .when(~price.contains("."), F.regexp_replace(price, r",([0-9]{2})\z", ".$1")).otherwise(price),
        "order_date": rewritten(F.col("order_date"), (
            r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00"))}


def repaired_uploads(rejected: DataFrame) -> DataFrame:
    """Rejected upload rows (raw fields) that break no rule once repaired, conformed.

    Every repaired row is screened like any other, so one fault that stays keeps it out."""
    fixed = classify_uploads(rejected.withColumns(repaired_fields()))
    return fixed.where("reason IS NULL").select("file_name", "line_no", *ORDER_COLUMNS)
