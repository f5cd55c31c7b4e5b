"""Quality of documents, from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed, sparse random vector and adds up, over
the whole corpus, the vectors of the words to its left and right. The sums are
the word vectors: words of like use get like vectors. Words share a fixed number
of hashed rows, so the table has the same size for any corpus. Signs such as
``&&&`` are words too, and case counts.

A document is pooled into the mean of its word vectors and the mean product of
neighbouring ones, which tells running text from repetition. A two-layer network
learns the label from these features. Its probabilities are calibrated by a
temperature on rows it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import words
from starforge.llm.common import text_or_empty
from starforge.llm.labelled import labelled_sample

ROW_BITS = 14
WIDTH = 32
STRETCH = 1 << 16


def rows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word, and the position of its text."""
    hashes, text = words.tokens(texts, words.WORDS_AND_SIGNS, words.SAME)
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64), text


def context_sums(texts: pa.Array) -> np.ndarray:
    """For each word of these texts, the sum of its neighbours' random vectors."""
    rng = np.random.default_rng(11)
    places, signs = rng.integers(0, WIDTH, (2, 1 << ROW_BITS)), rng.choice([-1.0, 1.0], (2, 1 << ROW_BITS))
    row, text = rows_of(texts)
    inside = text[1:] == text[:-1]
    left, right = row[:-1][inside], row[1:][inside]
    total = np.zeros(WIDTH << ROW_BITS)
    for place, sign in zip(places, signs):
        total += np.bincount(left * WIDTH + place[right], sign[right], WIDTH << ROW_BITS)
        total += np.bincount(right * WIDTH + (place[left] + WIDTH // 2) % WIDTH, sign[left], WIDTH << ROW_BITS)
    return total


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit word vectors from all of ``docs``. Partitions' sums are whole numbers, so their order doesn't matter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WIDTH << ROW_BITS)
        for batch in words.slices(batches, "text"):
            total += context_sums(batch["text"])
        yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(run, "sums binary").rdd
    whole = parts.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add, depth=3) if parts.getNumPartitions() else np.zeros(WIDTH << ROW_BITS)
    table = whole.reshape(-1, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The features of each text; zeros without words."""
    row, text = rows_of(texts)
    out = np.zeros((len(texts), 2 * WIDTH + 1), np.float32)
    for low in range(0, len(row), STRETCH):
        part, vectors = text[low: low + STRETCH], table[row[low: low + STRETCH + 1]]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        out[part[first], :WIDTH] += np.add.reduceat(vectors[: len(part)], first)
        pairs = vectors[:-1] * vectors[1:]
        pairs[text[low: low + len(pairs)] != text[low + 1: low + 1 + len(pairs)]] = 0
        if len(pairs) < len(part):
            pairs = np.vstack([pairs, np.zeros((1, WIDTH), np.float32)])
        out[part[first], WIDTH: 2 * WIDTH] += np.add.reduceat(pairs, first)
    n = np.bincount(text, minlength=len(texts))
    out[:, :-1] /= np.maximum(n, 1)[:, None]
    out[:, -1] = np.log1p(n)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the log odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.weights[2] + self.weights[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.odds(x) / self.temperature)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 40, rate: float = 3e-3) -> Network:
        rng = np.random.default_rng(5)
        order = rng.permutation(len(x))
        tests, learns = order[: len(x) // 10], order[len(x) // 10:]
        net = cls(x.mean(0), x.std(0) + 1e-3, [
            rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], units)), np.zeros(units), rng.normal(0, 0.1, units), np.zeros(1)])
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in net.weights]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(learns), max(1, len(learns) // 128)):
                step += 1
                hidden = net.hidden(x[batch])
                error = (sigmoid(net.odds(x[batch])) - y[batch]) / max(len(batch), 1)
                back = np.outer(error, net.weights[2]) * (hidden > 0)
                inputs = (x[batch] - net.mean) / net.scale
                slopes = [inputs.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
                for w, g, m in zip(net.weights, slopes, moments):
                    g = g + 1e-4 * w
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g * g - m[1])
                    w -= rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if len(tests):
            odds = net.odds(x[tests])
            loss = lambda t: -np.log(np.where(y[tests] == 1, sigmoid(odds / t), sigmoid(-odds / t)) + 1e-12).mean()
            net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
        return net


@dataclass
class Model:
    table: np.ndarray
    network: Network | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return self.network.probability(pooled(texts, self.table))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 20_000) -> Model:
    """Word vectors from all documents; the network from at most ``sample_rows`` labelled ones, none of them held out.

    Without any labelled document every score is 0.5.
    """
    table = word_vectors(docs, text_col)
    known = docs.sparkSession.sparkContext.broadcast(table)  # 2 MB for any corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield pa.record_batch([pa.array([r.tobytes() for r in pooled(batch["text"], known.value)], pa.binary()), batch["label"]], ["x", "y"])

    rows = labelled_sample(docs, labels, label, sample_rows, id_col, text_col).mapInArrow(run, "x binary, y int").collect()
    if not rows:
        return Model(table, None)
    rows.sort()
    return Model(table, Network.fit(np.array([np.frombuffer(r.x, np.float32) for r in rows], float), np.array([r.y for r in rows], float)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1) of each document. Null text counts as empty; repeated rows score alike."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield pa.record_batch([batch["id"], pa.array(model.value.scores(batch["text"]), pa.float64())], [id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, score double")


def at_least(docs: DataFrame, model: Model, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text_col):
            yield batch.filter(pa.array(model.value.scores(batch[text_col].fill_null("")) >= least))

    return docs.mapInArrow(run, docs.schema)
