"""Threshold-scaled sketches of texts: containment between documents of very unequal length.

A text's sketch holds the hash of every run of five words that lies below a fixed share
of all hashes.  Two sketches thus keep the same part of what their texts have in common,
and the sketch of joined texts is made of theirs.  Texts with few such hashes also keep
their least ones, up to ``LEAST``, so short texts are compared whole.  All of it runs as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WORDS = 5
SHARE = 8  # one hash in so many is kept
BELOW = -(1 << 63) + (1 << 64) // SHARE
LEAST = 16
GREATEST = (1 << 63) - 1


# All runs of five words, also overlapping ones, or a whole text of fewer words.
RUNS = rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{WORDS - 1}}}|\A[^ ]++(?: [^ ]++){{0,{WORDS - 2}}}\z))"


def _kept(hashes: Column) -> Column:
    return F.filter(F.sort_array(hashes), lambda h, i: (h < F.lit(BELOW)) | (i < LEAST))


def sketch(text: Column) -> Column:
    """The hashes kept of a text, ascending, as array<long>.

    Letter case and the width of white space don't count.  A text of fewer than five words
    is one run; null, empty and blank texts have an empty sketch."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    runs = F.regexp_extract_all(words, F.lit(RUNS), F.lit(1))
    return _kept(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run))))


def merged(a: Column, b: Column) -> Column:
    """The sketch of the runs of two texts taken together, from the texts' sketches."""
    return _kept(F.array_union(a, b))


def _reach(a: Column) -> Column:
    """The hash up to which a sketch holds every one of its text."""
    return F.when(F.size(a) < LEAST, F.lit(GREATEST)).otherwise(F.greatest(F.lit(BELOW - 1), F.element_at(a, -1)))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller text's runs that the other text has too, estimated from two sketches.

    Only hashes up to which both sketches are complete are compared.  1 for two texts without
    words, 0 for one such text and for nothing to compare."""
    reach = F.least(_reach(a), _reach(b))
    sizes = [F.size(F.filter(x, lambda h: h <= reach)) for x in (a, b)]
    common = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= reach))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.coalesce(
        F.try_divide(common.cast("double"), F.least(*sizes)), F.lit(0.0)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hex digits a hash; equal for equal sketches only."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``sketch``, the sketch of each whole text; an earlier column of that name is replaced."""
    return docs.withColumn("sketch", sketch(F.col("text")))
