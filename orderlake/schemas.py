"""Column lists and types of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Source order table, with the types the source declares.
SOURCE_TYPES = {
    "order_id": "bigint",
    "customer_name": "string",
    "product_name": "string",
    "quantity": "int",
    "price": "decimal(10,2)",
    "order_date": "timestamp_ntz",
}
ORDER_COLUMNS = list(SOURCE_TYPES)

# Bronze: the snapshot label, then the source columns (quantity widened).
BRONZE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("order_date", T.TimestampNTZType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Silver: typed, nullable order rows; times are UTC instants.
SILVER_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Gold: one row per product.
GOLD_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_orders", T.LongType()),
])
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Raw change records as read from the message log.
CHANGE_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Store uploads: every field as typed text.
UPLOAD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])

# Requests received by the scoring endpoint.
PRICE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Quality report rows.
CHECK_COLUMNS = ["check_name", "status", "violations"]
