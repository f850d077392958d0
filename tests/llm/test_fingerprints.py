"""Sketches against the whole sets of word runs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlake.llm.fingerprints import BELOW, LEAST, as_text, containment, fingerprints, merged


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def test_sketches_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "Two words"), (5, "two\n  WORDS "), (6, "a b c d e"), (7, "a b c d"),
             (None, "a b c d e"), (9, "a b c d e " * 20_000), (10, "x" * 300_000)]
    frame = spark.createDataFrame([(*t, "own") for t in texts], "doc_id long, text string, sketch string")
    found = {r.doc_id: r.sketch for r in fingerprints(frame).collect()}
    assert [len(found[i]) for i in (1, 2, 3, 4, 6, 7, 9, 10)] == [0, 0, 0, 1, 1, 1, 5, 1]
    assert found[4] == found[5] != found[6] == found[None]
    assert fingerprints(frame.limit(0)).count() == 0


def test_kept_hashes_and_merged_sketches(spark):
    rows = [(i, " ".join(words(n, i)), " ".join(words(m, 50 + i))) for i, (n, m) in enumerate(
        [(3, 900), (12, 14), (30, 30), (600, 10), (4000, 2000), (0, 40)])]
    frame = spark.createDataFrame(rows, "doc_id long, a string, b string")
    sketches = [fingerprints(frame.select("doc_id", F.col(c).alias("text"))).select("doc_id", F.col("sketch").alias(c)) for c in "ab"]
    found = {r.doc_id: r for r in sketches[0].join(sketches[1], "doc_id").withColumn("both", merged(F.col("a"), F.col("b"))).collect()}
    runs = lambda text: {" ".join(text.split()[k:k + 5]) for k in range(max(1, len(text.split()) - 4))} - {""}
    every = {(i, x): runs(x) for i, a, b in rows for x in (a, b)}
    hashed = dict(spark.createDataFrame([(r,) for r in set().union(*every.values())], "run string").select("run", F.xxhash64("run")).collect())
    for i, a, b in rows:
        for text, kept in ((every[i, a], found[i].a), (every[i, b], found[i].b), (every[i, a] | every[i, b], found[i].both)):
            hashes = sorted(hashed[r] for r in text)
            assert kept == [h for k, h in enumerate(hashes) if h < BELOW or k < LEAST]


def test_containment_estimates(spark):
    long, rows = words(20_000, 1), []
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):  # of a text of 2,000 words, so much is taken from one ten times as long
        n = int(2000 * share)
        rows.append((share, " ".join(long[500:500 + n] + words(2000 - n, 2)), " ".join(long)))
    rows += [(1.0, "", None), (0.0, "", "some"), (1.0, "Same  text", "same text"), (0.0, "short one", " ".join(long))]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, share double, a string, b string")
    for c in "ab":
        frame = fingerprints(frame.withColumn("text", F.col(c))).withColumn(c, F.col("sketch"))
    found = frame.select("share", containment(F.col("a"), F.col("b")).alias("found"), containment(F.col("b"), F.col("a")).alias("back"),
                         (as_text(F.col("a")) == as_text(F.col("b"))).alias("same"), F.size("a").alias("n")).collect()
    assert all(abs(r.share - r.found) < 0.12 and r.found == r.back for r in found)
    assert [r.found for r in found if r.share in (0, 1)] == [r.share for r in found if r.share in (0, 1)]
    assert [r.same for r in found[5:]] == [True, False, True, False]
