"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions and
placed on a Hilbert curve.  Documents are range-sorted by their place, and
neighbours are laid end to end into sequences of fixed length, so a sequence
mostly holds related texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.common import prepare, read_table, stored, with_text_columns

SEQUENCE = 2048
END_ID = 1
DIMENSIONS = 4
BITS = 15
SLOTS = 1024
# Marks that may close a word.  The tokenizer's special tokens end in none of them.
MARKS = ".,;:!?#*$%&()"
# Words a Python worker remembers, about 200 bytes each.
KNOWN_WORDS = 1_000_000


def hilbert_places(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each row of integer coordinates below 2**bits.

    Works from the highest bit down: each level undoes the reflection and swap of
    axes that the curve applies in that orthant, then the Gray code is unwound.
    """
    axes = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(axes)):
            inside = (axes[axis] >> level) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axes[axis]) & low)
            axes[axis] = axes[axis] ^ swap
            axes[0] = axes[0] ^ np.where(inside, low, swap)
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turn) >> level) & 1
    return place


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """The curve place of each document from its token ids."""
    counts = np.zeros((len(documents), SLOTS), np.float32)
    for row, ids in zip(counts, documents):
        row += np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22), minlength=SLOTS)
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projection = np.random.default_rng(17).normal(size=(SLOTS, DIMENSIONS)).astype(np.float32)
    unit = (1 + np.tanh(vectors @ projection)) / 2
    return hilbert_places(np.minimum((unit * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def word_parts(word: str) -> tuple[str, str]:
    """``word`` as a stem and its closing marks, which the tokenizer encodes apart.

    A stem of ASCII letters is lowered, as the tokenizer does.  Far fewer stems than
    words differ.  Words ending in letters beyond Cyrillic stay whole.
    """
    stem = word.rstrip(MARKS)
    if not stem[-1:].lower().isalnum() or stem[-1] > "\u052f":
        return word, ""
    return stem.lower() if stem.isascii() and stem.isalpha() else stem, word[len(stem):]


@cache
def word_encoder(tokenizer: str) -> Callable[[list], list[bytes]]:
    """The function from a list of texts to their 16-bit little-endian token ids.

    The tokenizer splits at white space before anything else, so words are encoded
    one by one and remembered; a long text never becomes one large encoding.  A
    Python worker keeps the words it knows from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    if model.get_vocab_size() > 1 << 16:
        raise ValueError("token ids must fit in 16 bits")
    known: dict[str, bytes] = {}

    def encode(texts: list) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        fresh = {w: word_parts(w) for w in set().union(*words) if w not in known}
        parts = [p for p in set(chain.from_iterable(fresh.values())) if p not in known]
        for at in range(0, len(parts), 1000):
            some = parts[at:at + 1000]
            for part, found in zip(some, model.encode_batch_fast(some, add_special_tokens=False)):
                known[part] = pack(f"<{len(found.ids)}H", *found.ids)
        known.update((w, known[stem] + known[marks]) for w, (stem, marks) in fresh.items())
        return [b"".join(map(known.__getitem__, w)) for w in words]

    return encode


def tokenised(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids`` (16-bit little-endian token ids, END_ID last) and ``curve``."""
    def build():
        encode, end = word_encoder(tokenizer), pack("<H", END_ID)

        def place(texts: list) -> list:
            ids = [i + end for i in encode(texts)]
            return [ids, curve_places([np.frombuffer(i, "<u2") for i in ids])]

        return place

    return with_text_columns(docs, "ids binary, curve long", build, keep=keep)


def cut_sequences(documents: Iterator[tuple], size: int) -> Iterator[tuple]:
    """Pieces (document, start, length, sequence, offset) of (document, length) pairs laid end to end.

    All sequences but the last few hold ``size`` ids.  What is left at the end is
    cut at powers of two, which need no padding.
    """
    sequence, offset, open_pieces = 0, 0, []
    for document, length in documents:
        start = 0
        while start < length:
            taken = min(length - start, size - offset)
            open_pieces.append((document, start, taken, sequence, offset))
            start, offset = start + taken, offset + taken
            if offset == size:
                yield from open_pieces
                sequence, offset, open_pieces = sequence + 1, 0, []
    left, room, at = offset, 0, 0
    for document, start, length, _, _ in open_pieces:
        while length:
            if not room:
                room = 1 << (left.bit_length() - 1)
                left, at, sequence = left - room, 0, sequence + 1
            taken = min(length, room)
            yield document, start, taken, sequence, at
            start, length, room, at = start + taken, length - taken, room - taken, at + taken


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` token ids.

    One row per piece: doc_id, start, length, ids (32-bit little-endian), doc_tokens,
    sequence_id, offset.  A null or empty text has only the end id.  Equal documents
    lie next to each other; rows with the same doc_id are packed one by one.  Each
    range of the curve is packed on its own, so no task depends on another.
    """
    prepare(docs.sparkSession)
    placed = stored(tokenised(docs, tokenizer, keep=["doc_id"]), "packing")
    # Copies share a place on the curve; the id spreads them over ranges.
    ranged = placed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "ids")
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    names = [f.split()[0] for f in schema.split(", ")]

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def documents():
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    yield (doc_id, ids), len(ids) // 2

        rows = []
        for (doc_id, ids), start, length, sequence, offset in cut_sequences(documents(), size):
            piece = np.frombuffer(ids, "<u2", length, 2 * start).astype("<u4").tobytes()
            rows.append((doc_id, start, length, piece, len(ids) // 2, first + sequence, offset))
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return ranged.select(F.col("doc_id").cast("long"), "ids").mapInArrow(lay_out, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids."""
    return pack_documents(docs, default_tokenizer())
