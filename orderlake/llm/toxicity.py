"""Toxicity severity by cumulative-link ordinal regression on sparse words.

One weight per hashed word is shared by all ordered thresholds:
P(grade > k) = sigmoid(w . x - t_k).  The sum of these chances over k is the
expected severity.  The model is fitted in numpy on a bounded labelled sample.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.common import read_table, stored, with_text_columns

WORD = re.compile(r"\w+")
LEAST_WORDS = 50


def features(word: str) -> list[int]:
    """Hashed features of a word: itself, and its beginnings of 4 to 8 letters, which
    inflected and compounded forms share."""
    return [zlib.crc32(x.encode("utf-8", "replace"))
            for x in (word, *(word[:k] + "-" for k in range(4, min(9, len(word)))))]


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and how often each occurs per 100 words.

    A text of under ``LEAST_WORDS`` words counts as that long."""
    words = WORD.findall(text.lower())
    found, count = np.unique(np.fromiter((f for w in words for f in features(w)), np.uint32), return_counts=True)
    return found, (100 * count / max(len(words), LEAST_WORDS)).astype(np.float32)


@dataclass
class SeverityModel:
    """Weights of the telling words by slot, shared by the ascending thresholds
    between grades, and the severity from which a text counts as toxic."""

    weights: dict[int, float]
    thresholds: np.ndarray
    cut: float = 0.5

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade (0 to the number of thresholds) for linear scores."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None] - scores[:, None], -50, 50)))).sum(axis=1)


def beyond_chance(high: np.ndarray, total: np.ndarray, rate: float) -> np.ndarray:
    """Whether words are in more toxic texts than chance allows: at least three, and four
    standard deviations above ``rate`` of all their texts.  Neither limit grows with the
    number of toxic texts, so words of a rare language count too."""
    return (high >= 3) & (high - rate * total >= 4 * np.sqrt(rate * (1 - rate) * total))


def severity_grades(slots: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from yes/no labels: toxic texts are ranked by the density of
    words that set toxic texts apart, and parted into thirds."""
    every, place = np.unique(np.concatenate(slots), return_inverse=True)
    parts = np.split(place, np.cumsum([len(s) for s in slots])[:-1])
    count = [np.zeros(len(every)), np.zeros(len(every))]
    for part, kind in zip(parts, toxic):
        count[kind][part] += 1
    n = [max(1, (toxic == k).sum()) for k in (0, 1)]
    telling = beyond_chance(count[1], count[0] + count[1], (toxic == 1).mean()) & ((count[1] + 0.5) / n[1] > 8 * (count[0] + 0.5) / n[0])
    density = np.array([v[telling[p]].sum() for p, v in zip(parts, values)])
    grades = np.zeros(len(slots), np.int64)
    of = np.flatnonzero(toxic == 1)
    if len(of):
        grades[of] = 1 + np.searchsorted(np.quantile(density[of], [1 / 3, 2 / 3]), density[of], side="left")
    return grades


def fit_severity(slots: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray,
                 sparsity: float = 0.002) -> SeverityModel:
    """Fit shared word weights and thresholds in two passes.

    Words over-represented in toxic texts beyond chance are candidates.  A first pass with an L1 penalty of ``sparsity`` picks
    those that still explain something beside the others; a second pass refits these almost freely.  All other words weigh zero,
    so long clean texts gather no noise.  Weights only ever add severity.
    """
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    every, column = np.unique(np.concatenate(slots), return_inverse=True)
    value = np.concatenate(values).astype(float)
    high, total = (np.bincount(column[pick], minlength=len(every)) for pick in (grades[row] > 0, slice(None)))
    graded = (grades > 0).sum()
    # The rates of both kinds are compared, so any share of toxic texts will do.
    often = high / max(1, graded) > 2 * (total - high) / max(1, len(grades) - graded)
    stays = (beyond_chance(high, total, graded / len(grades)) & often)[column]
    for penalty, steps in ((sparsity, 1000), (sparsity / 100, 6000)):
        row, column, value = row[stays], column[stays], value[stays]
        used, place = np.unique(column, return_inverse=True)
        w, t = _descend(row, place, value, len(used), grades, penalty, steps)
        stays = w[place] > 0
    model = SeverityModel(dict(zip(every[used].tolist(), w.tolist())), t)
    severity = model.severity(np.bincount(row, value * w[place], len(grades)))
    cuts = np.unique(severity)
    if len(cuts) > 1 and 0 < graded < len(grades):
        caught = 1 - np.searchsorted(np.sort(severity[grades > 0]), cuts) / graded
        alarms = 1 - np.searchsorted(np.sort(severity[grades == 0]), cuts) / (len(grades) - graded)
        best = max(1, int(np.argmax(caught - alarms)))
        model.cut = float(cuts[best - 1] + cuts[best]) / 2
    return model


def _descend(row: np.ndarray, column: np.ndarray, value: np.ndarray, width: int, grades: np.ndarray,
             penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative weights of ``width`` words and ascending thresholds, by accelerated proximal gradient."""
    n, levels = len(grades), max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(levels)[None]).astype(float)
    weight = 1 / n
    vector = np.ones(width)
    for _ in range(20):  # the largest curvature, by power iteration
        vector = np.bincount(column, weight * value * np.bincount(row, value * vector[column], n)[row], width)
        norm = np.linalg.norm(vector)
        vector = vector / (norm or 1.0)
    pace = 1 / (0.3 * levels * (1 + norm))
    at = np.concatenate([np.zeros(width), np.arange(levels) + 1.0])
    ahead, momentum = at, 1.0
    for _ in range(steps):
        gap = np.bincount(row, value * ahead[column], n)[:, None] - ahead[None, width:]
        gap = (1 / (1 + np.exp(np.clip(-gap, -50, 50))) - above) * weight
        g = np.concatenate([np.bincount(column, value * gap.sum(axis=1)[row], width) + penalty, -gap.sum(axis=0)])
        after = ahead - pace * g
        after[:width] = np.maximum(after[:width], 0)
        after[width:] = np.sort(after[width:])
        grown = (1 + (1 + 4 * momentum * momentum) ** 0.5) / 2
        ahead = after + (momentum - 1) / grown * (after - at)
        at, momentum = after, grown
    return at[:width], at[width:]


def telling_features(rows: DataFrame) -> np.ndarray:
    """Features that set toxic texts apart, counted over labelled texts (toxic, text) by Spark.

    These are all that ``fit_severity`` and ``severity_grades`` can use, so no others need to
    reach the driver."""
    def build():
        return lambda texts: [[text_features(t)[0].astype(np.int64) for t in texts]]

    found = with_text_columns(rows, "slots array<long>", build, keep=["toxic"])
    n = dict(found.groupBy("toxic").count().collect())
    count = found.select(F.explode("slots").alias("slot"), "toxic").groupBy("slot").agg(
        F.sum("toxic").alias("high"), F.count("*").alias("total"))
    rate = n.get(1, 0) / max(1, sum(n.values()))
    # The limits of ``beyond_chance``, a shade wider for the sake of rounding.
    apart = count.where((F.col("high") >= 3) & (F.col("high") - rate * F.col("total") >= 3.99 * F.sqrt(rate * (1 - rate) * F.col("total"))))
    return np.sort(np.array([r.slot for r in apart.select("slot").collect()], np.uint32))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list, list, np.ndarray]:
    """Telling features of at most ``per_label`` toxic and as many clean labelled texts, chosen by a hash of the id."""
    picked = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(per_label) for k in (0, 1)]
    rows = stored(docs.where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
                  .select(F.col("toxic").cast("int").alias("toxic"), "text", "doc_id"), "toxicity")
    telling = telling_features(rows)

    def build():
        def encode(texts: list) -> list:
            found = [text_features(t) for t in texts]
            held = [np.isin(slots, telling) for slots, _ in found]
            return [[slots[h].tobytes() for (slots, _), h in zip(found, held)], [values[h].tobytes() for (_, values), h in zip(found, held)]]

        return encode

    found = with_text_columns(rows, "slots binary, shares binary", build, keep=["doc_id", "toxic"]).toPandas().sort_values(["doc_id", "slots"])
    return ([np.frombuffer(s, np.uint32) for s in found["slots"]],
            [np.frombuffer(s, np.float32) for s in found["shares"]], found["toxic"].to_numpy(np.int64))


def score_severity(docs: DataFrame, model: SeverityModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``severity`` (expected grade), ``grade`` (nearest) and ``toxic`` (severity from the model's cut on).

    Null and empty texts, and all texts when there is no model, get severity 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        net = shared.value

        class Weights(dict):
            def __missing__(self, word: str) -> float:
                if len(self) > 500_000:
                    self.clear()
                self[word] = total = sum(net.weights.get(f, 0.0) for f in features(word))
                return total

        memo = Weights()

        def score(texts: list) -> list:
            if net is None:
                return [[0.0] * len(texts), [0] * len(texts), [False] * len(texts)]
            words = [WORD.findall((t or "").lower()) for t in texts]
            sums = [100 * sum(map(memo.__getitem__, w)) / max(len(w), LEAST_WORDS) for w in words]
            severity = np.where([bool(t) for t in texts], net.severity(np.array(sums, float)), 0.0)
            return [severity, np.rint(severity).astype(np.int32), severity >= net.cut]

        return score

    return with_text_columns(docs, "severity double, grade int, toxic boolean", build, keep=keep)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> SeverityModel | None:
    """A severity model learned from yes/no labels, or None unless both kinds occur."""
    slots, values, toxic = labelled_texts(docs, labels, per_label)
    if len(set(toxic)) < 2:
        return None
    return fit_severity(slots, values, severity_grades(slots, values, toxic))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = read_table(spark, root, "documents")
    return score_severity(docs, fit_toxicity(docs, read_table(spark, root, "labels")), keep=["doc_id"])
