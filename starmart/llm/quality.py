"""Judge a text's quality with a small convolutional network over its bytes.

Learned filters slide over the whole text, which is cut into chunks that overlap by a filter's
width, so every place is seen once.  Each chunk keeps its strongest response per filter, and a
small dense layer turns these into a score.  The mean of a text's chunk scores gives its
probability, so a long text is judged by all of its parts.

Since a byte has 256 values only, a filter's response is a sum of table entries, one per byte of
its width.  The network is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stage

WIDTH, FILTERS, HIDDEN = 6, 16, 12
CHUNK = 512  # places per chunk
SAMPLE_TEXTS = 1_500  # per label
SAMPLE_BYTES = 48_000_000  # per label; the text that reaches it is the last one drawn
EPOCHS, BATCH, RATE = 14, 32, 0.01


@dataclass
class Network:
    table: np.ndarray  # width x 256 x filters
    hidden: np.ndarray  # filters + 1 x hidden
    last: np.ndarray  # hidden + 1
    learned: bool = False  # whether it was trained on texts of both labels

    @staticmethod
    def start(seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        return Network(
            rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            rng.normal(0, 0.3, (FILTERS + 1, HIDDEN)).astype(np.float32),
            rng.normal(0, 0.3, HIDDEN + 1).astype(np.float32),
        )

    def pooled(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk of a text, and where it is."""
        places = max(1, len(text))
        data = np.zeros(places + WIDTH - 1, np.uint8)
        data[: len(text)] = text
        best, at = [], []
        for a in range(0, places, CHUNK):
            piece = data[a : min(a + CHUNK, places) + WIDTH - 1]
            count = len(piece) - WIDTH + 1
            response = self.table[0][piece[:count]]
            for j in range(1, WIDTH):
                response += self.table[j][piece[j : j + count]]
            where = response.argmax(axis=0)
            best.append(response[where, np.arange(FILTERS)])
            at.append(where + a)
        return np.array(best), np.array(at)

    def chunk_scores(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active = np.maximum(pooled, 0)
        inner = np.tanh(active @ self.hidden[:-1] + self.hidden[-1])
        return active, inner, inner @ self.last[:-1] + self.last[-1]

    def score(self, text: np.ndarray) -> float:
        mean = float(self.chunk_scores(self.pooled(text)[0])[2].mean())
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, seed: int = 3) -> Network:
    """Fit a network to texts with labels 0 and 1 by gradient steps (Adam) on the log loss."""
    net, rng = Network.start(seed), np.random.default_rng(seed)
    data = [np.frombuffer(t, np.uint8) for t in texts]
    weights = (net.table, net.hidden, net.last)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(data))
        for a in range(0, len(order), BATCH):
            gradients = [np.zeros_like(w) for w in weights]
            for i in order[a : a + BATCH]:
                pooled, at = net.pooled(data[i])
                active, inner, scores = net.chunk_scores(pooled)
                error = (1 / (1 + np.exp(-np.clip(scores.mean(), -30, 30))) - labels[i]) / len(scores)
                gradients[2][:-1] += error * inner.sum(axis=0)
                gradients[2][-1] += error * len(scores)
                back = error * net.last[:-1] * (1 - inner**2)
                gradients[1][:-1] += active.T @ back
                gradients[1][-1] += back.sum(axis=0)
                back = (back @ net.hidden[:-1].T) * (pooled > 0)
                padded = np.concatenate([data[i], np.zeros(WIDTH, np.uint8)])
                for j in range(WIDTH):
                    np.add.at(gradients[0][j], (padded[at + j], np.arange(FILTERS)[None, :]), back)
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for w, g, m, v in zip(weights, gradients, first, second):
                g /= BATCH
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    net.learned = len(np.unique(labels)) == 2
    return net


def learn(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on texts of any length, drawn by a hash of the id: up to ``SAMPLE_TEXTS`` or ``SAMPLE_BYTES`` of each label.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; other rows are left out.  Without texts of both labels
    the network cannot tell them apart, and ``learned`` stays false.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = docs.select("doc_id", "text", F.octet_length("text").alias("bytes"), F.xxhash64("doc_id").alias("draw")).where("bytes > 0").join(marks, "doc_id")
    sizes = stage(known.select("quality", "draw", "bytes"), "labelled")
    drawn = []
    for mark in (0, 1):
        # Texts are fetched only once their sizes are known, so no task holds more of them than the sample.
        first = sizes.where(F.col("quality") == mark).orderBy("draw", "bytes").limit(SAMPLE_TEXTS).collect()
        count = min(len(first), 1 + int(np.searchsorted(np.cumsum([r.bytes for r in first]), SAMPLE_BYTES)))
        if count:
            chosen = known.where((F.col("quality") == mark) & (F.col("draw") <= first[count - 1].draw))
            drawn += chosen.orderBy("draw", "bytes", "text").limit(count).collect()
    return train([r.text.encode() for r in drawn], np.array([r.quality for r in drawn]))


def quality_of(net: Network, text: str = "text") -> Column:
    """The probability of label 1 for a whole text, as a column.  A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(np.frombuffer((t or "").encode(), np.uint8)) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
