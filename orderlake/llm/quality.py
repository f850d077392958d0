"""Quality rules with robust multivariate outlier rejection.

Simple rules reject short and repetitive texts.  The rest are judged by the
Mahalanobis distance of a vector of transformed text statistics from the
centre of their language and source.  Centre and covariance are minimum
covariance determinant (MCD) estimates, so junk does not widen the limits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm.common import read_table, stored, with_text_columns

SYMBOLS = "#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Transformed statistics, with the least standard deviation assumed of each:
# many corpora have no symbols or repeated lines in most texts at all.
VECTOR = {"log_words": 0.8, "log_word_chars": 0.08, "log_symbols": 0.35, "log_dup_lines": 0.35, "repeat_share": 0.08}
BLOCK_ROWS = 4000
PRIOR_ROWS = 200
CUTOFF = 7.0


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a 3-word window whose words occur as a window twice or more."""
    n = len(words)
    if n < 4:
        return 0
    ids: dict[bytes, int] = {}
    w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), np.int64, n)
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    hit = count[window] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:k + n - 2] |= hit
    return int(covered.sum())


def text_statistics(texts: list) -> list:
    """The columns of ``STATISTICS`` for each text; all zero for null."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()  # of bytes: parted by ASCII white space only
        seen, repeats = set(), 0
        for line in data.split(b"\n"):
            if line in seen:
                repeats += 1
            elif line.strip():
                seen.add(line)
        blanks = sum(map(data.count, b" \t\n\v\f\r"))
        rows.append((len(words), len(text or "") - blanks, sum(map(data.count, SYMBOLS.encode())), repeats,
                     repeated_words(words)))
    return list(zip(*rows)) if rows else [[]] * 5


def statistic_vector() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"log_words": F.log(n), "log_word_chars": F.log((F.col("word_chars") + 1) / n),
            "log_symbols": F.log1p(100 * F.col("n_symbols") / n), "log_dup_lines": F.log1p("n_dup_lines"),
            "repeat_share": F.col("n_repeat_words") / n}


def robust_subset(x: np.ndarray, floor: np.ndarray, starts: int = 20, seed: int = 3) -> np.ndarray:
    """Rows that an MCD fit accepts: the half of least covariance determinant is
    sought from random starts by concentration steps, then widened to all rows
    within the 97.5 % ellipsoid."""
    n, d = x.shape
    h = (n + d + 1) // 2
    if h <= d + 1:
        return np.ones(n, bool)
    ridge = np.diag(floor ** 2)

    def distances(of: np.ndarray) -> tuple[np.ndarray, float]:
        cov = np.cov(of, rowvar=False, bias=True) + ridge
        diff = x - of.mean(axis=0)
        return np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff), np.linalg.slogdet(cov)[1]

    rng, fits = np.random.default_rng(seed), []
    middle = np.abs((x - np.median(x, axis=0)) / floor).sum(axis=1)
    picks = [np.argpartition(middle, h - 1)[:h]] + [rng.choice(n, d + 1, replace=False) for _ in range(starts)]
    for pick in picks:
        for _ in range(3):
            pick = np.argpartition(distances(x[pick])[0], h - 1)[:h]
        fits.append((distances(x[pick])[1], pick))
    pick = min(fits, key=lambda f: f[0])[1]
    for _ in range(20):
        after = np.argpartition(distances(x[pick])[0], h - 1)[:h]
        if set(after) == set(pick):
            break
        pick = after
    far = distances(x[pick])[0]
    # 4.35 and 12.83: median and 97.5 % point of chi-square with 5 degrees of freedom.
    return far <= 12.83 * max(np.median(far) / 4.35, 1.0)


def judge_outliers(stats: DataFrame, cutoff: float = CUTOFF, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``stats`` with ``distance``: the robust Mahalanobis distance within language and source.

    ``stats`` has the columns of ``STATISTICS``, ``lang``, ``source``, ``doc_id`` and
    ``base_failed``; rows that failed do not shape the estimates.  A large group is
    fitted in blocks of about ``block_rows`` rows, all rows in one block each, and the
    accepted rows of all blocks are pooled as sums.  A group's estimates lean on its
    language's with the weight of ``PRIOR_ROWS`` rows, which carries small groups.
    """
    dims, floor = list(VECTOR), np.array(list(VECTOR.values()))
    cross = [(i, j) for i in range(len(dims)) for j in range(i, len(dims))]
    sums = ["n", *(f"s{i}" for i in range(len(dims))), *(f"c{i}_{j}" for i, j in cross)]
    rows = stats.withColumns({**statistic_vector(), "_lang": F.coalesce("lang", F.lit("")),
                              "_source": F.coalesce("source", F.lit(""))})
    fit = rows.where("NOT base_failed")
    sizes = fit.groupBy("_lang", "_source").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    fit = fit.join(sizes, ["_lang", "_source"]).select(
        "_lang", "_source", F.expr("pmod(xxhash64(doc_id, n_words, word_chars), blocks)").alias("block"), *dims)

    def moments(group: pd.DataFrame) -> pd.DataFrame:
        x = group[dims].to_numpy(float)
        x = x[robust_subset(x, floor)]
        values = [len(x), *x.sum(axis=0), *((x[:, i] * x[:, j]).sum() for i, j in cross)]
        return pd.DataFrame([[group["_lang"].iloc[0], group["_source"].iloc[0], *map(float, values)]],
                            columns=["_lang", "_source", *sums])

    schema = "_lang string, _source string, " + ", ".join(f"{c} double" for c in sums)
    # Dealt by block, or the join's partitioning would keep a large group in one task.
    fit = fit.repartition("_lang", "_source", "block")
    blocks = fit.groupBy("_lang", "_source", "block").applyInPandas(moments, schema)
    groups = stored(blocks.groupBy("_lang", "_source").agg(*(F.sum(c).alias(c) for c in sums)), "quality")
    prior = groups.groupBy("_lang").agg(*(F.sum(c).alias(f"p_{c}") for c in sums))
    pooled = groups.join(prior, "_lang").select(
        "_lang", "_source", *((F.col(c) + F.col(f"p_{c}") * PRIOR_ROWS / F.col("p_n")).alias(c) for c in sums))
    limits = [f"m{i}" for i in range(len(dims))] + [f"w{i}_{j}" for i, j in cross]

    def invert(batches):
        for table in batches:
            out = []
            for row in table[sums].to_numpy():
                mean = row[1:1 + len(dims)] / row[0]
                cov = np.zeros((len(dims), len(dims)))
                for (i, j), c in zip(cross, row[1 + len(dims):]):
                    cov[i, j] = cov[j, i] = c / row[0] - mean[i] * mean[j]
                inverse = np.linalg.inv(cov + np.diag(floor ** 2))
                out.append([*mean, *((1 + (i != j)) * inverse[i, j] for i, j in cross)])
            made = pd.DataFrame(out, columns=limits)
            yield pd.concat([table[["_lang", "_source"]].reset_index(drop=True), made], axis=1)

    schema = "_lang string, _source string, " + ", ".join(f"{c} double" for c in limits)
    judged = rows.join(pooled.mapInPandas(invert, schema), ["_lang", "_source"], "left")
    square = sum(((F.col(dims[i]) - F.col(f"m{i}")) * (F.col(dims[j]) - F.col(f"m{j}")) * F.col(f"w{i}_{j}")
                  for i, j in cross), F.lit(0.0))
    return (judged.withColumn("distance", F.sqrt(F.greatest(square, F.lit(0.0))))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
            .select(*stats.columns, "distance", "kept"))


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics and verdict of every document; one row per input row.

    A null text has no words and fails the base rules.  Null languages and sources
    form groups of their own.  A group without any passing row rejects nothing more.
    """
    stats = with_text_columns(docs, STATISTICS, lambda: text_statistics, keep=["doc_id", "lang", "source"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_outliers(stored(stats.withColumn("base_failed", failed), "quality"), cutoff)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document with the figures behind it."""
    return quality_verdicts(read_table(spark, root, "documents")).drop("lang", "source")
