"""Chat records of any known layout formatted as training text.

A record is a VARIANT.  The nested field paths of each record are hashed to a
fingerprint that selects a declared mapping to canonical turns (role, text).  A
record with further fields, such as an id, is given the layout it contains.
Turns are then joined with marks.  Everything here is a SQL expression.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, functions as F

START, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"
# What must not occur inside a text: any "<|" and the marks of other common templates.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"
TYPES = r": (STRING|BIGINT|VOID|BOOLEAN|DOUBLE|FLOAT|VARIANT|DECIMAL\([0-9]+, ?[0-9]+\))"
TURNS = "array<struct<turn:long,role:string,text:string>>"
ROLES = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')"


def _messages(field: str, role: str, text: str) -> str:
    rows = f"try_variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>')"
    return (f"transform({rows}, (m, i) -> named_struct('turn', CAST(i AS LONG), 'role', "
            f"coalesce({ROLES}[m.{role}], m.{role}), 'text', m.{text}))")


def _exchange(asked: str, answered: str, extra: str | None = None) -> str:
    get = "try_variant_get(record, '$.{}', 'string')".format
    ask = get(asked) if extra is None else f"concat_ws('\\n\\n', {get(asked)}, nullif({get(extra)}, ''))"
    return (f"array(named_struct('turn', 0L, 'role', 'user', 'text', {ask}), "
            f"named_struct('turn', 1L, 'role', 'assistant', 'text', {get(answered)}))")


# Field paths of a layout, as Spark prints them without types -> its turns.
LAYOUTS = {
    "OBJECT<role, text, turn>":
        "array(named_struct('turn', try_variant_get(record, '$.turn', 'long'), 'role', "
        "try_variant_get(record, '$.role', 'string'), 'text', try_variant_get(record, '$.text', 'string')))",
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": _messages("messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": _messages("conversations", "from", "value"),
    "OBJECT<instruction, output>": _exchange("instruction", "output"),
    "OBJECT<input, instruction, output>": _exchange("instruction", "output", "input"),
    "OBJECT<completion, prompt>": _exchange("prompt", "completion"),
    "OBJECT<prompt, response>": _exchange("prompt", "response"),
}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT; types and values play no part."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), TYPES, ""))


def contains_layout(record: Column, paths: str) -> Column:
    """Whether a record holds all field paths of a layout; of a list, its first element counts, and an empty one will do."""
    listed = re.fullmatch(r"OBJECT<(\w+): ARRAY<OBJECT<(.*)>>>", paths)
    start, fields = (f"$.{listed[1]}[0].", listed[2]) if listed else ("$.", paths[len("OBJECT<"):-1])
    held = reduce(and_, (F.try_variant_get(record, start + f, "variant").isNotNull() for f in fields.split(", ")))
    if not listed:
        return held
    return held | F.coalesce(F.size(F.try_variant_get(record, f"$.{listed[1]}", "array<variant>")) == 0, F.lit(False))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text, known) of records (conv_id, record VARIANT).

    A conversation may be one record or one record per turn.  Null roles and texts
    become empty, and fields of no layout are ignored.  Where a record contains several
    layouts, the one with the most fields counts.  A record of an unknown layout gives one row
    with a null turn and ``known`` false, so it can be counted and never vanishes; one with an
    empty list of turns gives such a row with ``known`` true.
    """
    # Inside a one-element generator the fingerprint is computed once per record.
    rows = records.select("conv_id", "record", F.explode(F.array(fingerprint(F.col("record")))).alias("own"))
    exact = reduce(or_, (F.col("own") == F.xxhash64(F.lit(paths)) for paths in LAYOUTS))
    layout = F.when(exact, F.col("own"))
    for paths in sorted(LAYOUTS, key=lambda p: -p.count(",")):
        layout = layout.when(contains_layout(F.col("record"), paths), F.xxhash64(F.lit(paths)))
    rows = rows.select("conv_id", "record", F.explode(F.array(layout)).alias("layout"))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), F.expr(mapping).cast(TURNS)).otherwise(turns)
    return (rows.select("conv_id", F.col("layout").isNotNull().alias("known"), F.explode_outer(turns).alias("t"))
            .selectExpr("conv_id", "t.turn", "coalesce(t.role, '') AS role", "coalesce(t.text, '') AS text", "known"))


def escaped(text: Column) -> Column:
    r"""``text`` with a backslash put into every control string: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss`` (start and length of each assistant text in it).

    Turns follow their number, then role and text, so ties and repeated rows have one
    order.  Unknown layouts are left out; a conversation without turns is an empty text.
    """
    said = turns.where("known").select("conv_id", "turn", "role", "text", escaped(F.col("text")).alias("body"),
                        F.concat(F.lit(START), escaped(F.col("role")), F.lit(SAYS)).alias("head"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(
        F.col("turn").isNotNull(), F.struct("turn", "role", "text", "head", "body")))).alias("turns"))
    # Running sum of the formatted lengths: where each turn begins.
    numbered = whole.select("conv_id", F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["head"], t["body"], F.lit(DONE)))).alias("formatted"), F.expr(f"""
        aggregate(turns, named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start:long,length:long>>)),
            (a, t) -> named_struct('at', a.at + length(t.head) + length(t.body) + {len(DONE)},
                'spans', IF(t.role = 'assistant', concat(a.spans, array(named_struct(
                    'start', a.at + length(t.head), 'length', CAST(length(t.body) AS LONG)))), a.spans))).spans""").alias("loss"))
    return numbered


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, escapes undone."""
    parts = F.split(formatted, r"<\|turn\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts) - 1)  # nothing stands before the first mark

    def turn(part: Column) -> Column:
        sides = F.split(part, r"<\|says\|>")
        return F.struct(unescaped(sides[0]).alias("role"),
                        unescaped(F.regexp_replace(sides[1], r"<\|done\|>\z", "")).alias("text"))

    return F.transform(parts, turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, escapes undone."""
    return F.concat_ws("", F.transform(loss, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and digest what reads back from the result."""
    records = conversations.select("conv_id", F.to_variant_object(F.struct(
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "role", "text")).alias("record"))
    done = format_turns(canonical_turns(records))
    read = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
