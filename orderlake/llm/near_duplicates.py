"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch of a text takes the few word 5-grams that are least under one hash
(repeated ones told apart by their occurrence) and keeps them in text order, so
equal sketches suggest texts alike in wording and in order.  Texts with repeated
5-grams are also sketched without the repeats, and texts of few 5-grams are found
by an exact index.  Texts sharing a sketch or an index entry are compared; two are linked when a banded alignment of their 5-grams
gives a similarity of 0.8 or more.  Linked texts form one class.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm.common import beside_own_columns, connected_components, prepare, read_table, stored, with_text_columns

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
TAKEN = 4
FEW = 50
BLOCK = 512
STEP = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(29).integers(0, 2 ** 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordCodes(dict):
    """Word -> 64-bit code, remembered within a task."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        data = word.encode("utf-8", "replace")
        self[word] = code = zlib.crc32(data) << 32 | zlib.crc32(data + b"\0")
        return code


def shingles(text: str, codes: WordCodes) -> np.ndarray:
    """Hashes of the word 5-grams in text order; a shorter text is one shingle."""
    words = text.split()
    of = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(max(1, len(of) - WORDS + 1), np.uint64)
    for k in range(min(WORDS, len(of))):
        total = (total ^ of[k:k + len(total)]) * STEP
        total ^= total >> np.uint64(29)
    return total


def occurrences(of: np.ndarray) -> np.ndarray:
    """For each element, how often it came before."""
    order = np.argsort(of, kind="stable")
    sorted_of = of[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_of[1:] != sorted_of[:-1]]))
    counts = np.empty(len(of), np.uint64)
    counts[order] = np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))
    return counts


def order_sketches(of: np.ndarray) -> np.ndarray:
    """The text's sketches: per seed, its least labelled shingles hashed in text order."""
    labelled = of ^ (occurrences(of) * np.uint64(0xD6E8FEB86659FD93))
    ranks = labelled[None] * SEEDS[:, None]
    ranks ^= ranks >> np.uint64(32)
    if len(of) > TAKEN:
        at = np.sort(np.argpartition(ranks, TAKEN - 1, axis=1)[:, :TAKEN], axis=1)
    else:
        at = np.tile(np.arange(len(of)), (SKETCHES, 1))
    total = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(at.shape[1]):
        total = (total ^ of[at[:, k]]) * STEP
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def index_entries(distinct: np.ndarray) -> np.ndarray:
    """The least shingles of a text, so many that any two similar texts have one of them in common."""
    shared = int(np.ceil(SIMILARITY * len(distinct) - 1e-9))
    return (np.sort(distinct)[:len(distinct) - shared + 1] * STEP).view(np.int64)


def text_buckets(of: np.ndarray) -> np.ndarray:
    """All buckets in which a text of these shingles meets texts like it."""
    distinct = first_places(of)
    found = [order_sketches(of)]
    if len(distinct) < len(of):
        found.append(order_sketches(distinct))
    if len(distinct) <= FEW:
        found.append(index_entries(distinct))
    return np.concatenate(found)


def aligned(a: np.ndarray, b: np.ndarray) -> int:
    """Distinct shingles of ``a`` and ``b`` matched in the same order within a band.

    The band is as wide as two texts of the wanted similarity can drift apart.  As no
    shingle repeats, the alignment is a longest rising run of matched places.
    """
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= (1 - SIMILARITY) * max(len(a), len(b)) + 1
    to = to[near][np.argsort(at[near])]
    if (np.diff(to) > 0).all():
        return len(to)
    tails: list[int] = []
    for place in to.tolist():
        k = bisect_left(tails, place)
        tails[k:k + 1] = [place]
    return len(tails)


def first_places(of: np.ndarray) -> np.ndarray:
    """Distinct shingles in the order of their first places."""
    return of[np.sort(np.unique(of, return_index=True)[1])]


def links_within(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of similar texts that join all texts connected by similarity.

    Every text is compared with every other, except where both are joined already.
    """
    sizes = np.array([len(t) for t in texts])
    every, place = np.unique(np.concatenate(texts), return_inverse=True)
    starts, group = np.cumsum(sizes) - sizes, np.arange(len(texts))
    mark = np.zeros(len(every), np.int32)
    for i, text in enumerate(texts[:-1]):
        own = place[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[place[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        mark[own] = 0
        close = common >= SIMILARITY * (sizes[i] + sizes[i + 1:] - common)
        for j in np.flatnonzero(close) + i + 1:
            if group[i] != group[j]:
                both = aligned(text, texts[j])
                if both >= SIMILARITY * (len(text) + len(texts[j]) - both):
                    group[group == group[j]] = group[i]
                    yield i, int(j)


def same_row() -> Column:
    """Whether a row (doc_id, text_hash) is the one named by (_id, _hash).  Ids alone may be null or repeated."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, text_id, text_hash, class_hash) of every row: class_id is the least doc_id of its class.

    ``text_hash`` tells rows of one id apart; ``class_hash`` is that of the row that stands for the class.

    Texts with the same words are copies whatever their white space, and only one of
    them is compared with others.  Null and wordless texts are alike to nothing, so
    each such row is its own class.  A bucket of texts that share a sketch is compared in
    pairs of blocks of ``BLOCK`` texts, so none is too large for a task and no pair is missed.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def build():
        codes = WordCodes()

        def sketch(texts: list) -> list:
            ids, sketches = [], []
            for text in texts:
                words = (text or "").split()
                ids.append(int.from_bytes(hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8)
                                          .digest(), "little", signed=True) if words else None)
                sketches.append(text_buckets(shingles(text, codes)) if words else None)
            return [ids, sketches]

        return sketch

    rows = stored(with_text_columns(docs, "text_id long, sketches array<long>", build,
                                    keep=["doc_id", "text_hash"]), "duplicates")
    members = (rows.where("text_id IS NOT NULL").select("text_id", F.explode("sketches").alias("bucket"))
               .distinct())
    members = stored(members, "duplicates")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("text_id").alias("a"), F.max("text_id").alias(
        "b"), F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("all")).where("n > 1")
    # Buckets with the same texts need one comparison only.
    buckets = buckets.groupBy("n", "a", "b", "all").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    places = members.join(buckets, "bucket").withColumn("own", F.expr("pmod(xxhash64(text_id, 3), blocks)"))
    places = places.select("text_id", F.explode(F.expr(
        "transform(sequence(0L, blocks - 1), k -> struct(bucket, least(own, k) AS i, greatest(own, k) AS j))")).alias("place"))
    wanted = places.groupBy("text_id").agg(F.collect_list("place").alias("places"))
    # One row of each text brings its shingles.
    chosen = rows.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"))
    wanted = wanted.join(chosen, "text_id").select(
        F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"), "text_id", "places")
    texts = docs.join(wanted, same_row())

    def build_shingles():
        codes = WordCodes()
        return lambda texts: [[first_places(shingles(t or "", codes)).tobytes() for t in texts]]

    compared = with_text_columns(texts, "shingles binary", build_shingles, keep=["text_id", "places"])
    compared = compared.select(F.explode("places").alias("p"), "text_id", "shingles").select("p.*", "text_id", "shingles")
    compared = compared.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "text_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups():
            key, ids, of = None, [], []
            for batch in batches:
                for *place, text_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                    if place != key:
                        yield ids, of
                        key, ids, of = place, [], []
                    if not ids or ids[-1] != text_id:
                        ids.append(text_id)
                        of.append(np.frombuffer(data, np.uint64))
            yield ids, of

        for ids, of in groups():
            found = [(ids[i], ids[j]) for i, j in links_within(of)] if len(ids) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    components = connected_components(compared.mapInArrow(link, "a long, b long"))
    classes = rows.select("doc_id", "text_id", "text_hash").join(
        components, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", "text_id", "text_hash", F.coalesce("component", "text_id").alias("component"))
    least = classes.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    alone = F.col("component").isNull()
    return classes.join(least, "component", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"), "text_id",
        "text_hash", F.when(alone, F.col("text_hash")).otherwise(F.col("first.text_hash")).alias("class_hash"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, root, "documents")).select("doc_id", "class_id")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class: the one of least id.  Rows without words all stay, and all columns as they are."""
    return beside_own_columns(docs, ("text_hash",), first_of_classes)


def first_of_classes(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one document of each class; a column ``text_hash`` is added."""
    classes = stored(duplicate_classes(docs), "duplicates")
    named = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    dropped = classes.where("NOT (doc_id <=> class_id AND text_hash = class_hash)").select(*named).distinct()
    kept = docs.withColumn("text_hash", F.xxhash64("text")).join(dropped, same_row(), "left_anti")
    repeated = classes.where("text_id IS NOT NULL AND doc_id <=> class_id AND text_hash = class_hash").groupBy(
        *named).agg(F.count("*").alias("_copies")).where("_copies > 1")
    if not repeated.isEmpty():
        # Of equal rows one stays; all others are told apart by a number of their own.
        kept = kept.join(repeated, same_row(), "left").withColumn("_row", F.when(
            F.col("_copies").isNull(), F.monotonically_increasing_id()).otherwise(-1)).dropDuplicates(
            ["doc_id", "text_hash", "_row"])
    return kept
