"""Benchmark passages in documents, also with other numbers, names or units.

Words become templates: numbers, capitalised words and units turn into typed
placeholders.  Windows of template words are matched by hash against those of
the benchmark, and so are windows of the bare lower-case words, which a copy in
other letter case shares.  Windows made up mostly of placeholders say little as
templates and match by their words only.  A match counts when enough of an item's
windows lie on one alignment and each value of the item maps to a single value in
the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.common import beside_own_columns, read_table, with_text_columns

WINDOW = 8
BLOCK_WINDOWS = 1_000_000
UNITS = set("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton "
            "tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
            "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees".split())
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*\Z")
PLACES = {"<number>": 1, "<name>": 2, "<unit>": 3}
STEP = np.uint64(0x9E3779B97F4A7C15)


def trimmed(word: str) -> str:
    return word if word.isalnum() else EDGES.sub("", word)


def canonical(word: str) -> str:
    """A word's template form: a typed placeholder, or the bare lower-case word."""
    bare = trimmed(word)
    if NUMBER.match(bare):
        return "<number>"
    if bare.lower() in UNITS:
        return "<unit>"
    return "<name>" if bare[:1].isupper() and not bare.isupper() else bare.lower()


def bare(word: str) -> str:
    return trimmed(word).lower()


class Codes(dict):
    """Word -> number of its template form (upper half) and of its bare form (lower half).

    Forms are numbered in ``words``, those of the benchmark; placeholders come first.
    Any other form is 0, as no window with it can match.
    """

    def __init__(self, words: set[str]):
        super().__init__()
        self.numbers = dict(PLACES)
        for word in sorted(words):
            for form in (canonical(word), bare(word)):
                self.numbers.setdefault(form, len(self.numbers) + 1)

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = self.numbers.get(canonical(word), 0) << 32 | self.numbers.get(bare(word), 0)
        return code

    def forms(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words' template forms and of their bare forms."""
        both = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)


def window_hashes(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows of ``width`` codes that hold no 0."""
    gaps = np.concatenate([[0], np.cumsum(codes == 0)])
    at = np.flatnonzero(gaps[width:] == gaps[:-width])
    total = np.zeros(len(at), np.uint64)
    for k in range(width if len(at) else 0):
        total = (total ^ codes[at + k]) * STEP
        total ^= total >> np.uint64(29)
    return at, total


def telling_windows(codes: np.ndarray, width: int) -> set[int]:
    """Places of the windows of which at least half of the words are literal."""
    literal = np.concatenate([[0], np.cumsum(codes > len(PLACES))])
    return set(np.flatnonzero(2 * (literal[width:] - literal[:-width]) >= width).tolist())


def consistent(item: list[str], words: list[str], shift: int) -> float:
    """Share of the item's slots whose value maps to one value, aligned at ``shift``."""
    maps: dict[str, Counter] = defaultdict(Counter)
    for i, word in enumerate(item):
        if 0 <= i + shift < len(words) and canonical(word) in PLACES and canonical(words[i + shift]) == canonical(word):
            maps[bare(word)][bare(words[i + shift])] += 1
    total = sum(sum(c.values()) for c in maps.values())
    return sum(max(c.values()) for c in maps.values()) / total if total else 1.0


def leak_finder(items: list[tuple[int, str]], least: float, slots: float):
    """The function from a text to its leaked items: (item_id, share of windows matched, slot consistency, first word)."""
    texts = {key: (text or "").split() for key, text in items}
    codes = Codes({word for words in texts.values() for word in words})
    index: dict[tuple[int, int], dict[int, list]] = defaultdict(lambda: defaultdict(list))
    telling, sizes = {}, {}
    for key, words in texts.items():
        width = min(WINDOW, len(words))
        if width < 3:
            continue
        forms = codes.forms(words)
        telling[key], sizes[key] = telling_windows(forms[0], width), len(words) - width + 1
        for form, of in enumerate(forms):
            for at, code in zip(*(x.tolist() for x in window_hashes(of, width))):
                if form or at in telling[key]:
                    index[form, width][code].append((key, at))
    marks = {}
    for kind, known in index.items():
        marks[kind] = np.zeros(1 << 20, bool)
        marks[kind][np.array(list(known), np.uint64) >> np.uint64(44)] = True

    def share_of(key: int, matched: set[int]) -> float:
        """Matched share of the item's telling windows or of all its windows, whichever is more."""
        return max(len(matched & telling[key]) / max(1, len(telling[key])), len(matched) / sizes[key])

    def find(text: str | None) -> list[tuple]:
        words = (text or "").split()
        of = codes.forms(words)
        places: dict[tuple[int, int], tuple[set[int], set[int]]] = defaultdict(lambda: (set(), set()))
        for (form, width), known in index.items():
            at, own = window_hashes(of[form], width)
            maybe = marks[form, width][own >> np.uint64(44)]
            for start, code in zip(at[maybe].tolist(), own[maybe].tolist()):
                for key, place in known.get(code, ()):
                    places[key, start - place][form].add(place)
        # An inserted or lost word moves the alignment: shares of near shifts add up.
        best: dict[int, tuple] = {}
        by_item: dict[int, list] = defaultdict(list)
        for (key, shift), (alike, same) in places.items():
            by_item[key].append((shift, alike | same, same))
        for key, shifts in by_item.items():
            shifts.sort(key=lambda s: s[0])
            for i, (shift, matched, same) in enumerate(shifts):
                joint, exact, slack = set(matched), set(same), max(2, len(texts[key]) // 10)
                for other, more, more_same in shifts[i + 1:]:
                    if other - shift > slack:
                        break
                    joint |= more
                    exact |= more_same
                share = share_of(key, joint)
                if share >= least and share > best.get(key, (0, 0))[1]:
                    # In a copy of the words themselves each value stands for itself.
                    fit = 1.0 if share_of(key, exact) >= least else consistent(
                        texts[key], words, max(shifts[i:], key=lambda s: (s[0] - shift <= slack) * len(s[1]))[0])
                    if fit >= slots:
                        best[key] = (key, share, fit, shift)
        return sorted(best.values())

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, slots: float = 0.8,
               block_windows: int = BLOCK_WINDOWS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items each text holds.

    ``least`` is the share of an item's windows that must match, ``slots`` the
    share of its slots that must map consistently.  The benchmark (item_id, text) is
    matched in blocks of about ``block_windows`` words, so what a task holds is
    bounded while every item is matched against every document.  Items under three
    words, null and empty texts never match.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // block_windows + 1
    fields = "array<struct<item_id:long,share:double,consistency:double,first_word:long>>"
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "leaks"]
    rows = docs.select(*dict.fromkeys([*keep, "text"])).withColumn("leaks", F.expr(f"CAST(array() AS {fields})"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def build(shared=shared):
            find = leak_finder(shared.value, least, slots)
            names = ("item_id", "share", "consistency", "first_word")
            return lambda texts: [[[dict(zip(names, leak)) for leak in find(t)] for t in texts]]

        rows = with_text_columns(rows, f"_more {fields}", build, keep=list(dict.fromkeys([*keep, "text", "leaks"])))
        rows = rows.withColumn("leaks", F.concat("leaks", "_more")).drop("_more")
    return rows.select(*keep, "leaks")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, one row per pair."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return leaks.selectExpr("doc_id", "inline(leaks)")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, null and empty texts among them; all columns stay as they are."""
    benchmark = read_table(spark, root, "benchmark")
    return beside_own_columns(docs, ("leaks",), lambda rows: find_leaks(rows, benchmark).where(F.size("leaks") == 0))
