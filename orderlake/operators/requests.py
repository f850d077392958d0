"""Scoring requests: validating bodies and exploding them into prices.

A body is ``{"dataframe_split": {"columns": [...], "data": [[p], ...]}}`` or
``{"dataframe_records": [{"avg_price": p}, ...]}``.  Bodies are parsed once
into a VARIANT; every rule is an expression over it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.changes import is_json_object, parse_payload, payload_value

SPLIT = "dataframe_split"
RECORDS = "dataframe_records"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _is_number(v):
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER), F.lit(False))


def arrival(requests: DataFrame) -> Column:
    """What decides which row of a request came first: its time, then a digest of what it says."""
    said = [c for c in ("body", "content_type") if c in requests.columns]
    return F.struct("received_at", F.xxhash64(*said).alias("digest"))


def earliest_per_request(requests: DataFrame) -> DataFrame:
    """Only the earliest received row of each request_id, so retries add nothing.

    Of rows received at once, the one of least ``arrival``, in batch and stream alike."""
    rest = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id").agg(F.min_by(F.struct(*rest), arrival(requests)).alias("_r"))
            .select("request_id", "_r.*").select(*requests.columns))


def parse_requests(requests: DataFrame, input_columns: list[str]) -> DataFrame:
    """Request rows plus ``reason`` (NULL when scorable) and ``prices``.

    ``prices`` is the body's array of price variants in body order.  Rules,
    in order: missing_body, malformed_json, unknown_format, wrong_columns
    (columns must equal the model's input columns), empty_data, bad_value.
    """
    feature = input_columns[0]
    body = F.col("body")
    parsed = requests.select("*", F.inline(F.array(F.struct(parse_payload(body).alias("_parsed")))))
    parsed = parsed.select(*requests.columns, F.inline(F.array(F.struct(
        payload_value(F.col("_parsed"), body).alias("_v")))))
    v = F.col("_v")
    is_obj = is_json_object(body, v)
    has_split = F.try_variant_get(v, f"$.{SPLIT}", "variant").isNotNull()
    has_records = F.try_variant_get(v, f"$.{RECORDS}", "variant").isNotNull()
    columns_json = F.to_json(F.try_variant_get(v, f"$.{SPLIT}.columns", "variant"))
    data = F.try_variant_get(v, f"$.{SPLIT}.data", "array<variant>")
    records = F.try_variant_get(v, f"$.{RECORDS}", "array<variant>")
    rows = F.when(has_split, data).otherwise(records)
    lacks_price = F.exists(records, lambda r: F.try_variant_get(r, f"$.{feature}", "variant").isNull())
    wrong_columns = F.when(has_split, F.coalesce(columns_json != F.lit(json.dumps(input_columns, separators=(",", ":"))), F.lit(True))) \
        .otherwise(F.coalesce(lacks_price, F.lit(False)))
    split_bad = F.exists(data, lambda r: ~F.coalesce(
        (F.size(F.try_variant_get(r, "$", "array<variant>")) == 1)
        & _is_number(F.try_variant_get(r, "$[0]", "variant")), F.lit(False)))
    records_bad = F.exists(records, lambda r: ~_is_number(F.try_variant_get(r, f"$.{feature}", "variant")))
    bad_value = F.coalesce(F.when(has_split, split_bad).otherwise(records_bad), F.lit(False))
    reason = (
        F.when(body.isNull() | (body == ""), F.lit("missing_body"))
        .when(~is_obj, F.lit("malformed_json"))
        .when(has_split == has_records, F.lit("unknown_format"))
        .when(wrong_columns, F.lit("wrong_columns"))
        .when(F.coalesce(F.size(rows), F.lit(0)) <= 0, F.lit("empty_data"))
        .when(bad_value, F.lit("bad_value")))
    prices = F.when(has_split, F.transform(data, lambda r: F.try_variant_get(r, "$[0]", "variant"))) \
        .otherwise(F.transform(records, lambda r: F.try_variant_get(r, f"$.{feature}", "variant")))
    return parsed.select(*requests.columns, reason.alias("reason"), prices.alias("prices"))


def rejected_requests(requests: DataFrame, input_columns: list[str]) -> DataFrame:
    """One row per rejected request: request_id and the first failing reason."""
    return (parse_requests(earliest_per_request(requests), input_columns)
            .filter(F.col("reason").isNotNull()).select("request_id", "reason"))


def request_prices(requests: DataFrame, input_columns: list[str], keep_rejected: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per price of each scorable request: request_id, the columns ``keep``, position, avg_price.

    With ``keep_rejected``, a request that cannot be scored gives one row
    without position and price."""
    parsed = parse_requests(requests, input_columns)
    if keep_rejected:
        prices = F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("prices")))
    else:
        parsed, prices = parsed.filter(F.col("reason").isNull()), F.posexplode("prices")
    return parsed.select("request_id", *keep, prices.alias("position", "_p")).select(
        "request_id", *keep, F.col("position").cast("int").alias("position"),
        F.try_variant_get("_p", "$", "double").alias(input_columns[0]))


def daily_scoring(requests: DataFrame, input_columns: list[str], line, trained: tuple[float, float]) -> DataFrame:
    """Per UTC day of arrival: requests, rejected ones, prices scored and how they compare with training.

    Only the earliest row of each request counts, so a retry adds nothing, also on a later day.
    ``line`` predicts demand; ``trained`` holds the least and greatest price it was fitted on,
    both inside the range.  Means are NULL for a day without scored prices.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    prices = F.when(F.col("reason").isNull(), F.transform("prices", lambda p: F.try_variant_get(p, "$", "double")))
    rows = parse_requests(earliest_per_request(requests), input_columns).select(
        day.alias("day"), F.col("reason").isNotNull().alias("rejected"), F.posexplode_outer(prices).alias("position", "price"))
    rows = rows.withColumn("prediction", line.predict(F.col("price")))
    return rows.groupBy("day").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("requests"), F.count_if("rejected").alias("rejected_requests"),
        F.count("price").alias("prices"), F.count_if((F.col("price") < trained[0]) | (F.col("price") > trained[1])).alias("outside_training"),
        F.count_if(F.col("prediction") < 0).alias("negative_predictions"), F.avg("price").alias("avg_price"),
        F.avg("prediction").alias("avg_prediction"))
