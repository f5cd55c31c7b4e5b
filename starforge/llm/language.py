"""Language of documents, by a convolutional network over their bytes.

A text is cut into windows of fixed length. Filters of several widths slide over
the bytes of a window, and each gives its highest response. One linear layer and
a softmax turn these into a probability for each language. A document gets the
mean over all its windows.

A filter of width k holds one weight for each byte value at each of its k places.
Once trained, the weights of two places side by side are added up for all pairs of
bytes, so that a text needs half the lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import words
from starforge.llm.common import cut, text_or_empty
from starforge.llm.labelled import held_out

WINDOW = 64
WIDTHS = (2, 3, 4)
FILTERS = 16
REACH = WINDOW + max(WIDTHS) - 1
UNKNOWN = "und"
FOLD = words.LOWER.astype(np.uint8)


def windows(texts: pa.Array, most: int = 1 << 13) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of all windows, at most ``most`` at a time, and the position of the text of each.

    Windows follow each other without a gap and see the first bytes of the next one. Zeros fill up the last.
    """
    data, bounds = words.text_bytes(texts)
    count = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    start = bounds[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    for low in range(0, len(text), most):
        part = text[low: low + most]
        at = start[low: low + most, None] + np.arange(REACH)
        seen = FOLD[data[np.minimum(at, len(data) - 1)]]
        seen[at >= bounds[part + 1][:, None]] = 0
        yield seen, part


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


@dataclass
class Network:
    """``filters`` has, for each width, the weights by place, byte value and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def responses(self, seen: np.ndarray) -> list[np.ndarray]:
        """The response of every filter at every place of every window."""
        return [sum(part[k][seen[:, k: k + WINDOW]] for k in range(len(part))) for part in self.filters]

    def pairs(self) -> list[list[np.ndarray]]:
        """For each width, tables over two bytes (or one, at an odd end) that add up to the responses."""
        return [[(part[k][:, None] + part[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(part) else part[k]
                 for k in range(0, len(part), 2)] for part in self.filters]

    def probabilities(self, texts: pa.Array, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Of each language, for each text; zeros for a text without bytes."""
        total = np.zeros((len(texts), len(self.languages)))
        for seen, text in windows(texts, 1 << 9):
            one = seen.astype(np.intp)
            two = one[:, :-1] * 256 + one[:, 1:]
            pooled = []
            for width, parts in zip(WIDTHS, tables):
                response = 0
                for k, table in enumerate(parts):
                    index = two if 2 * k + 1 < width else one
                    response = response + table.take(index[:, 2 * k: 2 * k + WINDOW], axis=0)
                pooled.append(response.max(1))
            shares = softmax(np.maximum(np.hstack(pooled), 0) @ self.out + self.bias)
            np.add.at(total, text, shares)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-12)

    @classmethod
    def fit(cls, seen: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = 4, rate: float = 5e-3) -> Network:
        """Train by Adam on windows of known language."""
        rng = np.random.default_rng(3)
        width = FILTERS * len(WIDTHS)
        net = cls(languages, [rng.normal(0, 0.3, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS],
                  rng.normal(0, 0.2, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
        weights = [*net.filters, net.out, net.bias]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(seen)), max(1, len(seen) // 128)):
                step += 1
                x = seen[batch]
                responses = net.responses(x)
                places = [r.argmax(1) for r in responses]
                pooled = np.maximum(np.hstack([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, places)]), 0)
                error = softmax(pooled @ net.out + net.bias)
                error[np.arange(len(batch)), label[batch]] -= 1
                error /= len(batch)
                back = np.hsplit((error @ net.out.T) * (pooled > 0), len(WIDTHS))
                slopes = []
                for part, place, b in zip(net.filters, places, back):  # only the place of the highest response learns
                    slope = np.empty_like(part)
                    for k in range(len(part)):
                        byte = np.take_along_axis(x, place + k, 1).astype(np.int64)
                        slope[k] = np.bincount((byte * FILTERS + np.arange(FILTERS)).ravel(), b.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                    slopes.append(slope)
                for w, g, m in zip(weights, [*slopes, pooled.T @ error, error.sum(0)], moments):
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.01 * (g * g - m[1])
                    w -= rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        return net


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 20_000,
          text_windows: int = 4) -> Network | None:
    """A network from at most ``sample_rows`` documents of known language, none of them held out.

    It learns from ``text_windows`` windows at random places of each text, or of each 4 MB of a longer one.
    None without any such document.
    """
    usable = docs.filter(~held_out(F.col(id_col)) & F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    chosen = usable.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            order = np.random.default_rng(len(batch)).random
            for seen, text in windows(batch["text"], 1 << 16):
                mixed = np.lexsort((order(len(text)), text))
                first = np.searchsorted(text, text)
                held = mixed[np.arange(len(text)) - first < text_windows]
                yield pa.record_batch([pa.array([w.tobytes() for w in seen[held]], pa.binary()), batch["lang"].take(pa.array(text[held]))], ["seen", "lang"])

    rows = sorted(cut(texts.join(F.broadcast(chosen), "id").select("text", "lang").mapInArrow(run, "seen binary, lang string")).collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    seen = np.frombuffer(b"".join(r.seen for r in rows), np.uint8).reshape(-1, REACH)
    return Network.fit(seen, np.array([number[r.lang] for r in rows]), languages)


def predict(docs: DataFrame, model: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score (0 to 1, the probability of that language) of each document.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is no model. Repeated rows are predicted alike.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"),
                       F.coalesce(F.rlike(text_col, F.lit(r"\p{L}")), F.lit(False)).alias("worded"))
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = known.value
        tables = net and net.pairs()
        for batch in words.slices(batches, "text"):
            if net is None:
                best, names = np.zeros(len(batch)), np.full(len(batch), UNKNOWN, object)
            else:
                shares = net.probabilities(batch["text"], tables)
                worded = batch["worded"].to_numpy(zero_copy_only=False)
                best = np.where(worded, shares.max(1), 0.0)
                names = np.where(worded, np.array(net.languages, object)[shares.argmax(1)], UNKNOWN)
            yield pa.record_batch([batch["id"], pa.array(names, pa.string()), pa.array(best)], [id_col, "lang_pred", "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
