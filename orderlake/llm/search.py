"""Ranked lexical search by best positions in impact-ordered lists.

Documents are indexed in blocks.  For each query term a block has one list of its
documents, highest impact first.  A search reads all lists of an item side by side and
looks each new document up in the other lists at once, which gives its whole score and
marks its positions there as seen.  The best position of a list is the end of its
unbroken run of seen positions: no unseen document can score more than the sum of the
impacts that follow these runs.  The search ends when that sum is strictly below the
score of the last place wanted, so documents with equal scores are never lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake.llm.common import prepare, read_table, stored

# Everything ASCII but letters and digits parts terms; only A-Z are lower-cased.
BREAKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_DOCS = 8192
BLOCK_CELLS = 1 << 25
# Words of queries that are searched for in one pass over the documents.
PASS_WORDS = 500_000
COUNTS = "doc_id long, docs long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item_id long, item long, doc_id long, score long"


def terms_of(data: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return (data or b"").translate(BREAKS).split()


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """How often each document holds the terms of ``vocabulary``: one row per document that
    holds any, and per task one row with ``docs`` set, which has the number of documents
    with terms, of all their terms, and of documents by term."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {term: i for i, term in enumerate(shared.value)}
        schema = pa.schema([("doc_id", pa.int64()), ("docs", pa.int64()), ("n_terms", pa.int64()),
                            ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
        filled = total = 0
        holding = np.zeros(len(known), np.int32)
        for batch in batches:
            rows = []
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = terms_of(data)
                filled, total = filled + bool(words), total + len(words)
                found = {known[w]: n for w, n in Counter(words).items() if w in known}
                if found:
                    holding[list(found)] += 1
                    rows.append({"doc_id": doc, "n_terms": len(words), "terms": list(found), "counts": list(found.values())})
            yield pa.RecordBatch.from_pylist(rows, schema)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pylist([{"docs": filled, "n_terms": total, "terms": at, "counts": holding[at]}], schema)

    return docs.selectExpr("CAST(doc_id AS LONG)", "CAST(text AS BINARY)").mapInArrow(run, COUNTS)


class Block:
    """Impact-ordered lists of a block of documents.

    ``where[t, d]`` is one more than the position of document ``d`` in the list of term
    ``t``, or 0 if the document lacks the term."""

    def __init__(self, docs: np.ndarray, of: np.ndarray, terms: np.ndarray, impacts: np.ndarray, width: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.of, self.impacts = docs, of[order], np.append(impacts[order], 0)
        self.starts = np.searchsorted(terms[order], np.arange(width + 1))
        self.where = np.zeros((width, len(docs)), np.int16)
        self.where[terms[order], self.of] = np.arange(len(order)) - self.starts[terms[order]] + 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, documents) of this block and those in ``best``."""
        starts, ends = self.starts[terms], self.starts[terms + 1]
        unseen = [np.ones(n + 1, bool) for n in ends - starts]  # the last stands for the end of the list
        known = np.zeros(len(self.docs), bool)
        depth, step = 0, 2 * k
        while True:
            read = [self.of[s + depth:min(s + depth + step, e)] for s, e in zip(starts, ends)]
            fresh = np.zeros(len(known), bool)
            fresh[np.concatenate(read)] = True
            new = np.flatnonzero(fresh & ~known)
            known[new] = True
            places = self.where[terms][:, new].astype(np.int64)
            impacts = np.where(places > 0, self.impacts[starts[:, None] + places - 1], 0)
            best = best_of(np.append(best[0], weights @ impacts), np.append(best[1], self.docs[new]), k)
            for left, at in zip(unseen, places):
                left[at[at > 0] - 1] = False
            follow = starts + [left.argmax() for left in unseen]
            limit = weights @ np.where(follow < ends, self.impacts[follow], 0)
            if limit == 0 or len(best[0]) == k and limit < best[0][-1]:
                return best
            depth, step = depth + step, 2 * step


def best_of(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their documents, equal scores by ascending document."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        scores, docs = scores[high], docs[high]
    order = np.lexsort((docs, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], docs[order]


def grouped(items: list[tuple], most: int) -> list[tuple[np.ndarray, list[tuple]]]:
    """Items in groups of at most ``most`` different terms (or one item), each with its terms."""
    groups: list[tuple[set, list]] = []
    for item in items:
        if not groups or len(groups[-1][0] | set(item[2])) > most:
            groups.append((set(), []))
        groups[-1][0].update(item[2])
        groups[-1][1].append(item)
    return [(np.array(sorted(terms), np.int64), own) for terms, own in groups]


def search_blocks(counts: DataFrame, items: list[tuple], docs: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item (item_id, item, terms, weights)."""
    groups = grouped(items, BLOCK_CELLS // BLOCK_DOCS)
    size = min(BLOCK_DOCS, BLOCK_CELLS // max(len(terms) for terms, _ in groups) + 1)
    shared = counts.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item[:2]: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for _, own in shared.value for item in own}

        def search(parts: list[tuple]) -> None:
            ids, lengths, held, terms, tf = map(np.concatenate, zip(*parts))
            of = np.repeat(np.arange(len(ids)), held)
            norm = 75 + 25 * lengths * docs // total
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * norm[of])
            for wanted, own in shared.value:
                slot = np.searchsorted(wanted, terms)
                mine = np.append(wanted, -1)[slot] == terms
                block = Block(ids, of[mine], slot[mine], impacts[mine], len(wanted))
                for item_id, item, item_terms, weights in own:
                    best[item_id, item] = block.search(np.searchsorted(wanted, item_terms), weights, best[item_id, item], k)

        parts, rows = [], 0
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                if rows + len(part) > size:
                    search(parts)
                    parts, rows = [], 0
                lists = [part.column(i) for i in (2, 3)]
                parts.append((*(part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)), lists[0].value_lengths().to_numpy(),
                              *(x.flatten().to_numpy().astype(np.int64) for x in lists)))
                rows += len(part)
        if parts:
            search(parts)
        found = [(*item, doc, score) for item, (scores, of) in best.items() for score, doc in zip(scores.tolist(), of.tolist())]
        names = ("item_id", "item", "doc_id", "score")
        yield pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in found], pa.int64()) for i, n in enumerate(names)})

    return counts.where("docs IS NULL AND doc_id IS NOT NULL").select("doc_id", "n_terms", "terms", "counts").mapInArrow(run, FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, pass_words: int = PASS_WORDS) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text.  Rare terms weigh more, repeats in a document count
    less each time, and long documents are marked down.  Only scores above 0 count, and
    equal scores rank by ascending doc_id.  Null and empty texts on either side never
    match, nor do documents without an id; equal query rows count once, and different
    texts under one item_id are ranked apart.  Queries are taken in blocks of about
    ``pass_words`` words, each searched for in all documents.
    """
    items = stored(queries.where("text IS NOT NULL").selectExpr("CAST(item_id AS LONG)", "text", "xxhash64(text) AS item")
                   .distinct(), "search")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * pass_words) + 1
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block).collect()
        words = {(r.item_id, r.item): Counter(terms_of(r.text.encode("utf-8", "surrogatepass"))) for r in texts}
        vocabulary = sorted(set().union(*words.values()))
        if not vocabulary:
            continue
        counts = stored(count_terms(docs, vocabulary), "search")
        tasks = counts.where("docs IS NOT NULL")
        n, total = tasks.agg(F.sum("docs"), F.sum("n_terms")).first()
        if not total:
            continue
        holding = dict(tasks.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts")).collect())
        weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[i] + 1)))
                  for i, term in enumerate(vocabulary) if i in holding}
        place = {term: i for i, term in enumerate(vocabulary)}
        wanted = []
        for key, own in words.items():
            telling = sorted((place[t], weight[t] * times) for t, times in own.items() if weight.get(t))
            if telling:
                wanted.append((*key, *(np.array(x, np.int64) for x in zip(*telling))))
        if wanted:
            found = found.union(search_blocks(counts, wanted, n, total, k))
    best = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
