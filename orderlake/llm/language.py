"""Language identification with a byte-level convolutional network.

Texts are lower-cased, encoded as UTF-8 and cut into windows of fixed length.
Each window passes filters of several widths, max pooling and a softmax; the
text's distribution is the length-weighted mean over all its windows.  The
network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderlake.llm.common import beside_own_columns, read_table, with_text_columns

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
EMBEDDING = 8


@dataclass
class ByteNetwork:
    """Trained parameters; ``pairs`` holds, per filter width, one lookup table
    from a pair of neighbouring bytes to the filters' partial sums."""

    labels: list[str]
    pairs: dict[int, list[np.ndarray]]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each row of a (n, WINDOW) byte matrix."""
        result = np.empty((len(windows), len(self.labels)), np.float32)
        for at in range(0, len(windows), 64):
            x = windows[at:at + 64]
            pair = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
            pooled = []
            for width, tables in self.pairs.items():
                n = WINDOW - width + 1
                total = tables[0].take(pair[:, :n], axis=0)
                for k, table in enumerate(tables[1:], 1):
                    total += table.take(pair[:, 2 * k:2 * k + n], axis=0)
                pooled.append(total.max(axis=1))
            z = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.out + self.out_bias
            z = np.exp(z - z.max(axis=1, keepdims=True))
            result[at:at + 64] = z / z.sum(axis=1, keepdims=True)
        return result


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the index of each window's text, and its bytes used."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data], np.int64)
    buffer = b"".join(d.ljust(c * WINDOW, b"\0") for d, c in zip(data, counts))
    windows = np.frombuffer(buffer, np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(data)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = np.minimum(WINDOW, np.array([len(d) for d in data])[owner] - start * WINDOW)
    return windows, owner, np.maximum(used, 1)


def train_network(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64,
                  rate: float = 0.005, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on windows of labelled texts."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    windows, owner, used = byte_windows(texts)
    target = np.array([names.index(x) for x in labels])[owner]
    by_label = [np.flatnonzero(target == k) for k in range(len(names))]
    width_sum = FILTERS * len(WIDTHS)
    p = {"e": rng.normal(0, 0.5, (256, EMBEDDING)), "b": np.zeros(width_sum),
         "o": rng.normal(0, 0.2, (width_sum, len(names))), "c": np.zeros(len(names))}
    p |= {w: rng.normal(0, (2 / (w * EMBEDDING)) ** 0.5, (w * EMBEDDING, FILTERS)) for w in WIDTHS}
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, steps + 1):
        rows = np.array([rng.choice(by_label[k]) for k in rng.integers(0, len(names), batch)])
        x, y = windows[rows].copy(), target[rows]
        # Short texts fill only part of a window, so training sees such windows too.
        for i in np.flatnonzero(rng.random(batch) < 0.3):
            x[i, rng.integers(8, WINDOW):] = 0
        emb = p["e"][x]
        pooled, picks = [], []
        for w in WIDTHS:
            view = np.lib.stride_tricks.sliding_window_view(emb, w, axis=1).transpose(0, 1, 3, 2)
            view = view.reshape(batch, WINDOW - w + 1, w * EMBEDDING)
            act = view @ p[w]
            at = act.argmax(axis=1)
            picks.append((at, np.take_along_axis(view, at[:, :, None], axis=1)))
            pooled.append(np.take_along_axis(act, at[:, None, :], axis=1)[:, 0])
        hidden = np.concatenate(pooled, axis=1) + p["b"]
        active = np.maximum(hidden, 0)
        z = active @ p["o"] + p["c"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        delta = z / z.sum(axis=1, keepdims=True)
        delta[np.arange(batch), y] -= 1
        delta /= batch
        back = (delta @ p["o"].T) * (hidden > 0)
        grad = {"o": active.T @ delta, "c": delta.sum(0), "b": back.sum(0), "e": np.zeros_like(p["e"])}
        for k, w in enumerate(WIDTHS):
            at, view = picks[k]
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            grad[w] = np.einsum("nfd,nf->df", view, own)
            into = (own[:, :, None] * p[w].T[None]).reshape(batch, FILTERS, w, EMBEDDING)
            bytes_at = x[np.arange(batch)[:, None, None], at[:, :, None] + np.arange(w)]
            np.add.at(grad["e"], bytes_at, into)
        for k, g in grad.items():
            g = g + 1e-4 * p[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    pairs = {}
    for w in WIDTHS:
        single = [(p["e"] @ p[w][k * EMBEDDING:(k + 1) * EMBEDDING]).astype(np.float32) for k in range(w)]
        pairs[w] = [(single[k][:, None] + single[k + 1][None]).reshape(65536, FILTERS) for k in range(0, w, 2)]
    return ByteNetwork(names, pairs, p["b"].astype(np.float32), p["o"].astype(np.float32), p["c"].astype(np.float32))


def labelled_sample(docs: DataFrame, allowed: Column, per_language: int = 600, chars: int = 2000) -> pd.DataFrame:
    """At most ``per_language`` labelled texts of each language, chosen by a hash of
    the text; of each, ``chars`` characters from a hashed position.

    Each language has one greatest hash, and these few limits are broadcast, so texts
    are picked where they are read and only the sample is moved."""
    rank = F.xxhash64("text", F.lit(11))
    known = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("h")
    limits = (known.select("lang", rank.alias("h")).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language).groupBy("lang").agg(F.max("h").alias("limit")))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(1)).cast("long")).cast("int")
    return (known.join(F.broadcast(limits), "lang").where(rank <= F.col("limit"))
            .select("lang", F.col("text").substr(start + 1, F.lit(chars)).alias("text"), rank.alias("h"))
            .dropDuplicates(["lang", "h"]).toPandas().sort_values(["lang", "h"]))


def predict_language(docs: DataFrame, network: ByteNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the mean probability of that language).

    A null text, or one without a letter, gets ``und`` and 0.  So does every text
    when there is no network.  Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def build():
        net = shared.value

        def label(texts: list) -> list:
            pred, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            at = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            if at:
                windows, owner, used = byte_windows([texts[i] for i in at])
                chances = net.probabilities(windows) * used[:, None]
                mean = np.add.reduceat(chances, np.searchsorted(owner, np.arange(len(at))), axis=0)
                mean /= np.bincount(owner, used)[:, None]
                pred[at] = np.array(net.labels, object)[mean.argmax(axis=1)]
                score[at] = np.clip(mean.max(axis=1), 0, 1)
            return [pred, score]

        return label

    return with_text_columns(docs, "lang_pred string, score double", build, keep=keep)


def fit_language_model(docs: DataFrame, allowed: Column | None = None, per_language: int = 600) -> ByteNetwork | None:
    """A network trained on a bounded sample of the rows that ``allowed`` admits, or None without labels."""
    sample = labelled_sample(docs, F.lit(True) if allowed is None else allowed, per_language)
    return train_network(list(sample["text"]), list(sample["lang"])) if len(sample) else None


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    network = fit_language_model(docs, ~held_out)
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return predict_language(rows, network, keep=["doc_id", "held_out"])


def keep_identified(spark: SparkSession, docs: DataFrame, root: str, above_chance: float = 1.5) -> DataFrame:
    """Documents whose language the network can place; the others go.

    Null texts and texts without a letter go, and so do those whose likeliest language has less
    than ``above_chance`` times the probability that each would have by chance.  Without labels
    to learn from, every text with a letter stays.  All columns stay as they are.
    """
    network = fit_language_model(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = min(1.0, above_chance / len(network.labels)) if len(network.labels) > 1 else 0.0
    return beside_own_columns(docs, ("lang_pred", "score"), lambda rows: predict_language(rows, network).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)))
