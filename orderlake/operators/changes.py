"""Change events: parsing, screening, decoding and replaying them.

``envelope`` parses each record's payload once and exposes every field the
other operators need.  Replaying events into current state is a
``max_by(..., lsn)`` aggregate per order, which aggregates partially before
the shuffle and ignores redelivered copies (they are identical).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.changes import (OPERATIONS, UPSERT_OPERATIONS, base64_cents, cents_to_decimal,
                                         decode_price, has_non_null_field, is_base64, is_json_number,
                                         is_json_object, is_json_text, micros_to_timestamp,
                                         micros_to_wall_clock, parse_payload, payload_text, payload_value)
from orderlake.operators.sequence import with_next
from orderlake.schemas import SILVER_COLUMNS

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


# Typed view of the envelope fields the jobs read.  A field that is absent
# or cannot take its type is NULL; the rest of the envelope still reads.
ENVELOPE_TYPE = (
    "struct<op string, source struct<lsn bigint, ts_ms bigint>, "
    "after struct<order_id bigint, customer_name string, product_name string, quantity int, "
    "price string, order_date bigint>, before struct<order_id bigint>>")


def envelope(records: DataFrame) -> DataFrame:
    """Record columns plus the parsed envelope's fields.

    Fields are NULL unless the payload is one JSON object in valid UTF-8.
    ``order_key`` is the order an event is about: ``after.order_id`` for
    r/c/u and ``before.order_id`` for d.
    """
    keep = [c for c in RECORD_COLUMNS if c in records.columns]
    text = payload_text(F.col("value"))
    # The parse and the typed extraction run inside one-element generators:
    # filters on their output cannot be pushed below a Generate, so each
    # payload is parsed and walked exactly once however many fields and
    # predicates use it.
    parsed = records.select(
        *keep, F.inline(F.array(F.struct(text.alias("_text"),
                                         parse_payload(text).alias("_parsed")))))
    parsed = parsed.select(*keep, "_text", F.inline(F.array(F.struct(
        payload_value(F.col("_parsed"), F.col("_text")).alias("_v")))))
    parsed = parsed.select(*keep, "_v", F.inline(F.array(F.struct(
        is_json_object(F.col("_text"), F.col("_v")).alias("_obj"),
        F.try_variant_get(F.col("_v"), "$", ENVELOPE_TYPE).alias("_e")))))
    v = F.col("_v")
    is_obj = F.col("_obj")

    # The typed extraction turns a number into text, which could pass as base64.
    price_is_text = is_obj & is_json_text(v, "$.after.price")

    def f(name: str):
        return F.when(is_obj, F.col(f"_e.{name}"))

    return parsed.select(
        *keep,
        F.col("value").isNull().alias("is_tombstone"),
        is_obj.alias("is_object"),
        f("op").alias("op"),
        (is_obj & is_json_text(v, "$.op")).alias("op_is_text"),
        f("source.lsn").alias("lsn"),
        f("source.ts_ms").alias("ts_ms"),
        (is_obj & is_json_number(v, "$.source.ts_ms")).alias("ts_ms_is_number"),
        (is_obj & has_non_null_field(v, "$.after")).alias("after_has_value"),
        f("after.order_id").alias("after_order_id"),
        f("after.order_id").try_cast("int").alias("after_order_id_int"),
        f("after.customer_name").alias("after_customer_name"),
        f("after.product_name").alias("after_product_name"),
        f("after.quantity").alias("after_quantity"),
        F.when(price_is_text, F.col("_e.after.price")).alias("after_price"),
        (is_obj & F.col("_e.after.price").isNotNull() & ~price_is_text).alias("price_not_text"),
        f("after.order_date").alias("after_order_date"),
        f("before.order_id").alias("before_order_id"),
    ).withColumn(
        "order_key",
        F.when(F.col("op") == "d", F.col("before_order_id"))
        .when(F.col("op").isin(*UPSERT_OPERATIONS), F.col("after_order_id")))


def decoded_after(prefix_op: bool = False) -> list:
    """The ``after`` image decoded to silver columns."""
    cols = [
        F.col("after_order_id_int").alias("order_id"),
        F.col("after_customer_name").alias("customer_name"),
        F.col("after_product_name").alias("product_name"),
        F.col("after_quantity").alias("quantity"),
        decode_price(F.col("after_price")).alias("price"),
        micros_to_timestamp(F.col("after_order_date")).alias("order_date"),
    ]
    return ([F.col("op")] if prefix_op else []) + cols


def flag_malformed(records: DataFrame) -> DataFrame:
    """One row per record: partition, offset, op (text only) and is_malformed.

    A tombstone (NULL value) is not malformed.
    """
    env = envelope(records)
    return env.select(
        "partition", "offset",
        F.when(F.col("op_is_text"), F.col("op")).alias("op"),
        (~F.col("is_tombstone") & ~F.col("is_object")).alias("is_malformed"))


def kept_inserts(env: DataFrame) -> DataFrame:
    """Inserts and snapshot reads whose ``after`` has some non-null field."""
    return env.filter(F.col("is_object") & F.col("op").isin("c", "r") & F.col("after_has_value"))


def inspect_events(records: DataFrame) -> DataFrame:
    """Kept inserts and snapshot reads with order id, product and encoded price."""
    return kept_inserts(envelope(records)).select(
        "op", F.col("after_order_id").alias("order_id"),
        F.col("after_product_name").alias("product_name"),
        F.col("after_price").alias("price"))


def decode_change_rows(records: DataFrame) -> DataFrame:
    """Kept inserts and snapshot reads as typed silver rows (redeliveries included)."""
    return kept_inserts(envelope(records)).select(*decoded_after(prefix_op=True))


def usable_events(records: DataFrame) -> DataFrame:
    """Events that can be applied: an object with a known op, an lsn and an order key."""
    return envelope(records).filter(
        F.col("is_object") & F.col("op").isin(*OPERATIONS)
        & F.col("lsn").isNotNull() & F.col("order_key").isNotNull())


def current_orders(events: DataFrame) -> DataFrame:
    """Current state per order: the event with the greatest lsn wins; a
    delete removes the order.  Older or repeated events change nothing."""
    image = F.struct("op", "lsn", "after_order_id_int", "after_customer_name",
                     "after_product_name", "after_quantity", "after_price", "after_order_date")
    latest = (events.groupBy("order_key").agg(F.max_by(image, "lsn").alias("_e"))
              .select("order_key", "_e.*"))
    return (latest.filter(F.col("op") != "d")
            .select(F.col("order_key").try_cast("int").alias("order_id"),
                    *decoded_after()[1:]))


def apply_changes(records: DataFrame) -> DataFrame:
    """Replay every change record into the current orders table."""
    return current_orders(usable_events(records)).select(*SILVER_COLUMNS)


HISTORY_COLUMNS = ["order_id", "lsn", "op", "valid_from", "valid_to", "quantity", "price"]


def history_events(records: DataFrame) -> DataFrame:
    """Usable events as history entries: order key, lsn, op, commit time and values."""
    return usable_events(records).select(
        "order_key", "lsn", "op",
        F.timestamp_millis(F.col("ts_ms")).alias("valid_from"),
        F.col("after_quantity").alias("quantity"),
        decode_price(F.col("after_price")).alias("price"))


def _with_periods(entries: DataFrame) -> DataFrame:
    """Entries deduplicated per (order, lsn), each valid until the order's next entry.

    The dedup aggregates partially on (order, lsn), and the successor lookup
    range-partitions on (order, lsn), so an order with a large share of all
    events is spread over several tasks at both steps.
    """
    ev = entries.dropDuplicates(["order_key", "lsn"])
    return with_next(ev, "order_key", "lsn", "valid_from", "valid_to")


def merge_history(stored: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge new history entries into a stored history table.

    The stored table keeps delete entries too (they close the version
    before them), so for every order touched by ``entries`` the periods are
    recomputed from its old and new entries together, whatever their order
    of arrival; other orders are kept as stored.  Merging the same entries
    again changes nothing.
    """
    if stored is None:
        return _with_periods(entries)
    touched = entries.select("order_key").distinct()
    untouched = stored.join(touched, "order_key", "left_anti")
    again = stored.join(touched, "order_key", "left_semi").drop("valid_to")
    return untouched.unionByName(_with_periods(again.unionByName(entries)))


def history_versions(stored: DataFrame) -> DataFrame:
    """The versions of a stored history table: one row per r/c/u entry."""
    return (stored.filter(F.col("op").isin(*UPSERT_OPERATIONS))
            .select(F.col("order_key").try_cast("int").alias("order_id"), *HISTORY_COLUMNS[1:]))


def order_history(records: DataFrame) -> DataFrame:
    """Each order's versions, one row per r/c/u event, valid until the next event."""
    return history_versions(merge_history(None, history_events(records)))


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot be applied, with the first rule each breaks.

    Tombstones are legitimate and never listed.  Keeps the raw bytes.
    """
    env = envelope(records)
    op = F.col("op")
    upsert = op.isin(*UPSERT_OPERATIONS)
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(op.isNull() | ~op.isin(*OPERATIONS), F.lit("missing_op"))
        .when(upsert & F.col("after_order_id").isNull(), F.lit("missing_image"))
        .when((op == "d") & F.col("before_order_id").isNull(), F.lit("missing_image"))
        .when(F.col("price_not_text") | (F.col("after_price").isNotNull() & ~is_base64(F.col("after_price"))),
              F.lit("bad_price")))
    return (env.filter(~F.col("is_tombstone"))
            .select("partition", "offset", "key", "value", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of records with equal key and value bytes, delivered two or more times.

    The first copy is the earliest append, ties broken by partition then
    offset.  Grouping aggregates partially, so a record redelivered many
    times never gathers its copies in one task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    # Digests stand for key and value, so whole payloads are never shuffled.
    return (records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy(F.sha2("key", 256).alias("_key"), F.sha2("value", 256).alias("_value"))
            .agg(first.alias("_first"), F.max("timestamp").alias("_last"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("first_offset"),
                    "copies",
                    ((F.unix_micros("_last") - F.unix_micros(F.col("_first.timestamp")))
                     / F.lit(1e6)).alias("delay_seconds")))


def capture_lag(records: DataFrame) -> DataFrame:
    """Per UTC commit day and op: event count and append-time lag in ms."""
    env = envelope(records).filter(
        F.col("is_object") & F.col("op").isin(*OPERATIONS) & F.col("ts_ms_is_number"))
    lag = F.unix_millis("timestamp") - F.col("ts_ms")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86400000)).cast("int"))
    return (env.select(day.alias("day"), "op", lag.alias("lag_ms"))
            .groupBy("day", "op")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("lag_ms").alias("avg_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms")))


# Snapshots built from change events land on Mondays at 00:00 UTC; 1970-01-05 was one.
WEEK_MS = 7 * 86_400_000
MONDAY_MS = 4 * 86_400_000


def events_by_landing(events: DataFrame) -> DataFrame:
    """Per order and landing time, the event that decides among those committed since the landing before.

    The greatest lsn decides.  Columns: order_key, landing (epoch ms), lsn, event, and the first
    and last commit time.  An order keeps at most one row a week, however many events it has.
    """
    event = F.struct("op", F.col("after_customer_name").alias("customer_name"), F.col("after_product_name").alias("product_name"),
                     F.col("after_quantity").cast("bigint").alias("quantity"), "after_price", "after_order_date")
    return (events.where(F.col("ts_ms").isNotNull())
            .withColumn("landing", F.col("ts_ms") + F.pmod(F.lit(MONDAY_MS) - F.col("ts_ms"), F.lit(WEEK_MS)))
            .groupBy("order_key", "landing")
            .agg(F.max("lsn").alias("lsn"), F.max_by(event, "lsn").alias("event"),
                 F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")))


def landing_times(deciding: DataFrame) -> list[int]:
    """Every Monday after the earliest and not after the latest commit time, as epoch ms."""
    first, last = deciding.agg(F.min("first_ms"), F.max("last_ms")).first()
    if first is None:
        return []
    return list(range(first + WEEK_MS - (first - MONDAY_MS) % WEEK_MS, last + 1, WEEK_MS))


def orders_at(deciding: DataFrame, landings: list[int]) -> DataFrame:
    """The orders that existed at each of the consecutive ``landings``, as bronze rows.

    ``deciding`` comes from ``events_by_landing``.  At a landing, the event with the greatest lsn
    of all committed until then decides, so an event that was committed early but overtaken in
    lsn order never shows.  An order is listed from its first event until its delete.
    """
    so_far = Window.partitionBy("order_key").orderBy("landing")
    valid = (deciding.withColumn("newest", F.max("lsn").over(so_far)).where("lsn = newest")
             .withColumn("until", F.coalesce(F.lead("landing").over(so_far), F.lit(landings[-1] + WEEK_MS)))
             .withColumn("since", F.greatest("landing", F.lit(landings[0])))
             .where((F.col("event.op") != "d") & (F.col("since") < F.col("until"))))
    held = valid.select("order_key", "event", F.explode(F.sequence("since", F.col("until") - WEEK_MS, F.lit(WEEK_MS))).alias("at"))
    day = F.date_from_unix_date((F.col("at") / F.lit(86_400_000)).cast("int"))
    return held.select(
        F.concat(F.date_format(day, "yyyyMMdd"), F.lit("000000")).alias("snapshot_id"), F.col("order_key").alias("order_id"),
        "event.customer_name", "event.product_name", "event.quantity",
        cents_to_decimal(base64_cents(F.col("event.after_price"))).alias("price"),
        micros_to_wall_clock(F.col("event.after_order_date")).alias("order_date"))


def cancelled_sales(events: DataFrame) -> DataFrame:
    """Orders, units and value each product lost to orders whose newest event is a delete.

    An order counts with the values of its newest read, insert or update; orders without one
    are left out.  ``cancelled_share`` is of all the product's orders, cancelled or not.
    """
    values = F.when(F.col("op") != "d", F.struct(
        F.col("after_product_name").alias("product_name"), F.col("after_quantity").alias("quantity"), "after_price"))
    orders = events.groupBy("order_key").agg(
        F.max_by("op", "lsn").alias("op"), F.max_by(values, F.when(F.col("op") != "d", F.col("lsn"))).alias("last"))
    orders = orders.where("last IS NOT NULL").select(
        "last.product_name", "last.quantity", decode_price(F.col("last.after_price")).alias("price"), (F.col("op") == "d").alias("gone"))

    def of_gone(value):
        return F.coalesce(F.sum(F.when(F.col("gone"), value)), F.lit(0))

    return (orders.groupBy("product_name").agg(
        F.count_if("gone").alias("cancelled_orders"), of_gone(F.col("quantity")).cast("bigint").alias("cancelled_units"),
        of_gone(F.col("quantity") * F.col("price")).cast("double").alias("cancelled_value"),
        (F.count_if("gone") / F.count("*")).alias("cancelled_share")).where("cancelled_orders > 0"))
