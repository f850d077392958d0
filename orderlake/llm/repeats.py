"""Removal of long byte strings that occur more than once, by prefix doubling.

A position's rank at length L names the L bytes that start there; ranks at twice
the length come from pairs of ranks at the growing offset.  Ranks are hashes, so
tasks compute them alone and Spark only finds out which ones are shared.

The 200-byte windows that share their least 64-byte string form a stretch; both copies
of a repeated window choose that string alike.  Stretches whose string is unique drop
out, and those that recur as a whole are settled.  The rest is ranked again at greater
length, in blocks of windows and then window by window, until each is unique or past
the threshold.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.common import read_table, stored, with_text_columns

LENGTH = 200
SHORT = 64
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20
# Windows to a block when partly shared stretches are ranked again.
WIDTHS = (12, 1)
FIELDS = ("part", "whole", "first", "last", "anchor")
ROWS = "array<struct<part:long,whole:long,first:int,last:int,anchor:int>>"
KEY = ["doc_id", "text_id"]


def doubled(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Rank pairs (position, position + offset) renamed to single ranks."""
    pairs = ranks[:-offset] * STEP + (ranks[offset:] ^ MIX) * MIX
    pairs ^= pairs >> np.uint64(31)
    return pairs * STEP


def ranks_of(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Ranks of every position of a byte array at each of the ascending ``lengths``."""
    ranks, length, found = (data.astype(np.uint64) + np.uint64(1)) * STEP, 1, []
    for wanted in lengths:
        while 2 * length <= wanted:
            ranks, length = doubled(ranks, length), 2 * length
        found.append(doubled(ranks, wanted - length) if wanted > length else ranks)
    return found


def joint(first: np.ndarray, last: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Rank of all bytes that overlapping windows cover, from the full ranks of the outer two."""
    return (first * STEP + (last ^ MIX) * MIX) ^ width.astype(np.uint64) * STEP


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their least 64-byte string.

    For each: rank of that string, rank of all bytes the stretch covers, first and last start,
    and where the string lies."""
    short, full = ranks_of(data, SHORT, LENGTH)
    least = (short & ~np.uint64(0xFFFFFFFF)) | np.arange(len(short), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - SHORT + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - SHORT + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return short[at[first]], joint(full[first], full[last], last - first), first, last, at[first]


def blocks_of(data: list[bytes], asked: list[list], width: int) -> list[list[dict]]:
    """The asked stretches (first, last, anchor) of each text in blocks of at most ``width`` windows.

    Blocks lie at fixed distances from the anchor, so copies are parted alike.  ``part`` ranks
    the bytes that all windows of a whole block have in common: where it is unique, so is each
    window.  ``whole`` ranks all bytes that the block's own windows cover."""
    parts = [text[s["first"]:s["last"] + LENGTH] for text, own in zip(data, asked) for s in own]
    if not parts:
        return [[] for _ in data]
    common, full = ranks_of(np.frombuffer(b"".join(parts), np.uint8), LENGTH - width + 1, LENGTH)
    offsets, rows, k = np.cumsum([0, *map(len, parts)]).tolist(), [], 0
    for own in asked:
        found = []
        for s in own:
            move, k = offsets[k] - s["first"], k + 1
            for block in range((s["anchor"] - s["last"]) // width, (s["anchor"] - s["first"]) // width + 1):
                end = s["anchor"] - block * width
                found.append((max(s["first"], end - width + 1), min(s["last"], end), end + move, move, s["anchor"]))
        if found:
            first, last, end, move, anchor = np.array(found, np.int64).T
            whole = joint(full[first + move], full[last + move], last - first)
            rows.append([dict(zip(FIELDS, r)) for r in zip(common[end].view(np.int64).tolist(), whole.view(np.int64).tolist(),
                                                           first.tolist(), last.tolist(), anchor.tolist())])
        else:
            rows.append([])
    return rows


def text_stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """``stretches`` of a whole text, worked off in blocks that overlap by a window."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, BLOCK_BYTES):
        block = np.frombuffer(data, np.uint8, min(len(data) - start, BLOCK_BYTES + LENGTH - 1), start)
        part, whole, *places = stretches(block)
        parts.append((part, whole, *(p + start for p in places)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64),) * 5


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def covered(spans: np.ndarray) -> np.ndarray:
    """Disjoint, ascending byte ranges covered by the windows of start ranges (first, last)."""
    if not len(spans):
        return np.zeros((0, 2), np.int64)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    end = np.maximum.accumulate(spans[:, 1] + LENGTH)
    fresh = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > end[:-1]]))
    return np.stack([spans[fresh, 0], np.append(end[fresh[1:] - 1], end[-1])], axis=1)


def settled(found: DataFrame) -> DataFrame:
    """Rows whose ``part`` occurs more than once, each marked ``repeated`` if all of it does too.

    ``open`` rows must be looked at more closely: those that are unique as a whole, and one
    of each kind of repeated ones that may share windows with them."""
    found = stored(found, "repeats", free_shuffles=True)
    twice = stored(found.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part"), "repeats", free_shuffles=True)
    found = stored(found.join(twice, "part"), "repeats", free_shuffles=True)
    place = F.struct(*KEY, "first")
    kinds = stored(found.groupBy("part", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")), "repeats", free_shuffles=True)
    mixed = kinds.groupBy("part").agg((F.count("*") > 1).alias("several"), F.min("n").alias("least")).where(
        "several AND least = 1").select("part", F.lit(True).alias("mixed"))
    kinds = stored(kinds.join(mixed, "part", "left"), "repeats", free_shuffles=True)
    return stored(found.join(kinds, ["part", "whole"]).select(
        *KEY, "first", "last", "anchor", (F.col("n") > 1).alias("repeated"),
        (F.col("mixed").isNotNull() & ((F.col("n") == 1) | F.col("place").eqNullSafe(place))).alias("open")), "repeats", free_shuffles=True)


def gathered(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """One row per text with the list ``name`` of its rows, under keys that don't clash with a text's."""
    return rows.groupBy(*(F.col(k).alias(f"_{k}") for k in KEY)).agg(F.collect_list(F.struct(*columns)).alias(name))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text bytes removed and kept) of every row of ``docs``.

    Columns: doc_id, n_bytes, ``removed`` (list of start and end, in bytes) and ``kept``
    (binary).  Every byte covered by a 200-byte string that also starts anywhere else
    goes.  Null and short texts keep all.  Rows are told apart by id and text; rows alike
    in both are copies of each other like any others.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("text_id").eqNullSafe(F.col("_text_id"))

    def build():
        def find(texts: list) -> list:
            rows = []
            for text in texts:
                part, whole, *places = text_stretches(encoded(text))
                rows.append([dict(zip(FIELDS, s)) for s in zip(part.view(np.int64).tolist(), whole.view(np.int64).tolist(),
                                                               *(p.tolist() for p in places))])
            return [rows]

        return find

    known = settled(with_text_columns(docs, f"s {ROWS}", build, keep=KEY).selectExpr(*KEY, "inline(s)"))
    spans = [known.where("repeated")]
    for width in WIDTHS:
        def build_blocks(width=width):
            # Rows alike in id and text have all asked stretches of both in their list.
            def rank(pairs: list) -> list:
                asked = [[dict(zip(FIELDS[2:], s)) for s in {tuple(a[f] for f in FIELDS[2:]) for a in p["asked"]}] for p in pairs]
                return [blocks_of([encoded(p["text"]) for p in pairs], asked, width)]

            return rank

        asked = docs.join(gathered(known.where("open"), "asked", *FIELDS[2:]), same).select(*KEY, F.struct("text", "asked").alias("pair"))
        known = settled(with_text_columns(asked, f"s {ROWS}", build_blocks, text="pair", keep=KEY).selectExpr(*KEY, "inline(s)"))
        spans.append(known.where("repeated"))
    spans = stored(gathered(reduce(DataFrame.union, spans), "spans", "first", "last"), "repeats", free_shuffles=True)

    def build_cut():
        def cut(pairs: list) -> list:
            sizes, removed, kept = [], [], []
            for pair in pairs:
                data = encoded(pair["text"])
                ranges = covered(np.array([(s["first"], s["last"]) for s in pair["spans"] or ()],
                                          np.int64).reshape(-1, 2)).tolist()
                edges = [0, *(x for r in ranges for x in r), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            return [sizes, removed, kept]

        return cut

    rows = docs.join(spans, same, "left").select("doc_id", F.struct("text", "spans").alias("pair"))
    return with_text_columns(rows, "n_bytes long, removed array<struct<start:long,end:long>>, kept binary", build_cut,
                             text="pair", keep=["doc_id"])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    done = remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
