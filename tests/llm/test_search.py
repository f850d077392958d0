"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from orderlake.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def brute_force(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    """Every document scored for every query, by the scoring formula."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), doc))
        out |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("cells", [1 << 25, 900])
def test_best_documents_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_DOCS", 30)
    pick = random.Random(5)
    words = [f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(4000)] + ["Ärger", "ÄRGER", "Big", "bIG", "x_1"]
    docs = [(i, " ".join(pick.choices(words, k=pick.choice((1, 5, 40, 300))))) for i in range(600)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(90)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, " .,-\n"), (2003, "w1 " * 30_000)]
    queries = [(i, ", ".join(pick.choices(words, k=pick.choice((1, 3, 30))))) for i in range(40)]
    queries += [(50, docs[3][1]), (51, None), (52, ""), (53, "nowhere"), (54, docs[4][1] + " " + docs[4][1])]
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                  spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert set(map(tuple, found.collect())) == brute_force(docs, queries, 7)


def test_queries_in_blocks_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red fox", 1), (2, "red", 2), (None, "red fox", 3), (3, "blue", 4), (4, "x", 5)],
                                 "doc_id long, text string, rank int")
    queries = spark.createDataFrame([(1, "Red fox"), (1, "Red fox"), (1, "blue"), (None, "fox")], "item_id long, text string")
    found = sorted(((r.item_id or 0, r["rank"], r.doc_id) for r in search.rank_documents(docs, queries, pass_words=1).collect()))
    assert found == [(0, 1, 1), (1, 1, 1), (1, 1, 3), (1, 2, 2)]
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0


def test_search_stops_before_the_ends_of_its_lists():
    import numpy as np

    n = 3000
    impacts = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)]) ** 2
    block = search.Block(np.arange(n), np.tile(np.arange(n), 2), np.repeat([0, 1], n), impacts, 2)
    looked_up = []
    where = block.where

    class Watched:
        def __getitem__(self, rows):
            part = where[rows]

            class Columns:
                def __getitem__(self, at):
                    looked_up.extend(at[1])
                    return part[at]
            return Columns()

    block.where = Watched()
    scores, docs = block.search(np.array([0, 1]), np.array([3, 2]), (np.zeros(0, int), np.zeros(0, int)), 5)
    assert docs.tolist() == [0, 1, 2, 3, 4] and len(looked_up) < 100
