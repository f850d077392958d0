"""The fields found in change events, which carry no schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.changes import is_json_object, parse_payload, payload_text, payload_value

_MEMBERS = "map<string,variant>"


def json_type_name(value: Column) -> Column:
    """The JSON type of a VARIANT: object, array, string, number, boolean or null."""
    name = F.schema_of_variant(value)
    return (F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null").otherwise("number"))


def event_layouts(records: DataFrame) -> DataFrame:
    """One row per layout, which is the nested names and types of an event: records, first_seen, last_seen, example.

    Tombstones and malformed records are left out.  Events of one layout have the same fields,
    so only an example of each needs to be walked.
    """
    text = payload_text(F.col("value"))
    # One-element generators, so that each payload is parsed once.
    parsed = records.where("value IS NOT NULL").select("timestamp", F.inline(F.array(F.struct(
        text.alias("text"), parse_payload(text).alias("parsed")))))
    events = parsed.select("timestamp", "text", F.inline(F.array(F.struct(payload_value(F.col("parsed"), F.col("text")).alias("event")))))
    return (events.where(is_json_object(F.col("text"), F.col("event")))
            .groupBy(F.schema_of_variant("event").alias("layout"))
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.min("text").alias("example")))


def layout_fields(layouts: DataFrame) -> DataFrame:
    """Every field path and JSON type over all ``layouts``: path, json_type, records, first_seen, last_seen.

    Objects are entered at any depth, one level at a time; arrays are not.  ``layouts`` is read
    once per level, so it should be a stored table.
    """
    level = layouts.select("layout", F.lit("").alias("above"), F.parse_json("example").alias("value"))
    found = None
    while found is None or not level.isEmpty():
        members = level.select("layout", "above", F.explode(F.try_variant_get("value", "$", _MEMBERS)).alias("name", "value"))
        fields = members.select("layout", F.concat("above", "name").alias("path"), json_type_name(F.col("value")).alias("json_type"), "value")
        found = fields.drop("value") if found is None else found.unionByName(fields.drop("value"))
        level = fields.where("json_type = 'object'").select("layout", F.concat("path", F.lit(".")).alias("above"), "value")
    # A name that holds a dot may spell the same path as a nested field; a record counts once.
    return found.distinct().join(layouts.drop("example"), "layout").groupBy("path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
