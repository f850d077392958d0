"""Expressions over change-event payloads.

A change record's ``value`` is the UTF-8 JSON envelope
``{"before", "after", "source", "op", "ts_ms", "transaction"}``.  The payload
is parsed once into a VARIANT and every field is read from it by path, so a
record is never parsed twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four change operations: snapshot read, insert (create), update, delete.
OPERATIONS = ("r", "c", "u", "d")
# Operations whose ``after`` image holds the order's new values.
UPSERT_OPERATIONS = ("r", "c", "u")

# Canonical base64: groups of four, with an optional padded final group.
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# 2^64, the modulus of an eight-byte two's-complement integer.
TWO_POW_64 = Decimal(2 ** 64)

# Variant schema names of JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def payload_text(value: Column) -> Column:
    """The payload bytes as text; NULL (a tombstone) stays NULL."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """The payload as the first element of a VARIANT array that ends in the text's hash.

    Spark's parser stops after one complete value, so text behind it would go
    unnoticed; inside an array it breaks the syntax or shifts the hash.
    ``payload_value`` takes the payload out again.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def payload_value(parsed: Column, text: Column) -> Column:
    """The payload ``text`` as parsed by ``parse_payload``, NULL unless it is one complete JSON value."""
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is valid UTF-8 and, ignoring surrounding white
    space, exactly one complete JSON object.  NULL text gives false."""
    t = F.btrim(text, F.lit(" \t\n\r"))
    return F.coalesce(
        F.is_valid_utf8(text) & parsed.isNotNull() & t.startswith("{") & t.endswith("}"),
        F.lit(False))


def field(parsed: Column, path: str, type_name: str) -> Column:
    """A field of the payload cast to ``type_name``; NULL when absent or not castable."""
    return F.try_variant_get(parsed, path, type_name)


def json_type(parsed: Column, path: str) -> Column:
    """The JSON type of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def is_json_number(parsed: Column, path: str) -> Column:
    """True when the field at ``path`` is a JSON number."""
    return F.coalesce(json_type(parsed, path).rlike(_NUMBER_TYPES), F.lit(False))


def is_json_text(parsed: Column, path: str) -> Column:
    """True when the field at ``path`` is a JSON string."""
    return F.coalesce(json_type(parsed, path) == F.lit("STRING"), F.lit(False))


def has_non_null_field(parsed: Column, path: str) -> Column:
    """True when the field at ``path`` is an object with at least one non-null member."""
    members = F.try_variant_get(parsed, path, "map<string,variant>")
    return F.coalesce(F.exists(F.map_values(members), lambda v: ~F.is_variant_null(v)),
                      F.lit(False))


def is_base64(text: Column) -> Column:
    """Strict base64 check (the JVM decoder silently skips stray characters)."""
    return text.rlike(BASE64_TEXT)


def base64_cents(text: Column) -> Column:
    """Base64 of a big-endian two's-complement integer, as a decimal(21,0).

    Leading bytes that only repeat the sign are dropped first.  NULL for NULL,
    non-base64 text, no bytes, or more than eight bytes that count.
    """
    raw = F.when(is_base64(text), F.try_to_binary(text, F.lit("base64")))
    hexed = F.regexp_replace(F.hex(raw), "^((00)+(?=[0-7])|(FF)+(?=[89A-F]))", "")
    n = (F.length(hexed) / 2).cast("int")
    unsigned = F.conv(hexed, 16, 10).cast("decimal(21,0)")
    negative = F.substring(hexed, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    # 2^(8n): exact as a long up to seven bytes; eight bytes need 2^64 itself
    # (a double-to-decimal cast would round it through its shortest string).
    modulus = F.when(n == 8, F.lit(TWO_POW_64).cast("decimal(21,0)")).otherwise(
        F.pow(F.lit(2), n * 8).cast("long").cast("decimal(21,0)"))
    signed = F.when(negative, unsigned - modulus).otherwise(unsigned)
    return F.when((n >= 1) & (n <= 8), signed.cast("decimal(21,0)"))


def cents_to_price(cents: Column) -> Column:
    """Integer cents as the nearest double of the exact amount."""
    return (cents.cast("decimal(23,0)") / F.lit(100)).cast("double")


def decode_price(text: Column) -> Column:
    """An encoded price (base64 cents) as a double; NULL when undecodable."""
    return cents_to_price(base64_cents(text))


def micros_to_timestamp(micros: Column) -> Column:
    """Epoch microseconds as a UTC timestamp; NULL stays NULL."""
    return F.timestamp_micros(micros)


def cents_to_decimal(cents: Column) -> Column:
    """Integer cents as an exact decimal(10,2); NULL when they don't fit."""
    return (cents * F.lit(Decimal("0.01"))).try_cast("decimal(10,2)")


def micros_to_wall_clock(micros: Column) -> Column:
    """Epoch microseconds as the wall-clock time in UTC, whatever the session time zone."""
    days = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).cast("timestamp_ntz")
    return days + F.make_dt_interval(secs=F.pmod(micros, F.lit(86_400_000_000)) / F.lit(Decimal(1_000_000)))
