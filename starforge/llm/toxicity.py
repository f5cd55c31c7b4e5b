"""Toxicity of documents, by a weighted lexicon of insults.

Texts are folded first: letters of other scripts that look like Latin ones,
full-width letters and digits that stand for letters become those letters, one
character for one. The lexicon starts from a short list of English insults.
Terms and weights are learned from labelled documents: whole words, and
beginnings of words, that many toxic documents hold and clean ones hardly ever.
An Aho-Corasick automaton finds all terms in one pass over a text. A term inside
a harmless phrase, such as "trash can", doesn't count.

The weights found are set against the length of the text, and a logistic curve
fitted to the labelled documents turns that into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import text_or_empty
from starforge.llm.labelled import labelled_sample

INSULTS = ("idiot moron loser scum worthless pathetic trash clown disgusting stupid imbecile cretin dumbass "
           "bastard asshole bitch whore slut scumbag retard vermin subhuman").split()
HARMLESS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "pathetic fallacy", "stupid question", "pond scum")
DEFAULT_WEIGHT = 4.0

#: Digits written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіѕјкмтнвԁԛԝαοεικνρτυ", "aeopcyxisjkmthbdqwaoeikvptu"))
#: i and l are one letter here, since 1 stands for both.
FOLD = str.maketrans(
    {chr(65 + i): chr(97 + i) for i in range(26)} | {chr(base + i): chr(97 + i) for base in (0xFF21, 0xFF41) for i in range(26)}
    | LOOKALIKES | {k.upper(): v for k, v in LOOKALIKES.items()} | DIGITS)
ONE_LETTER = str.maketrans("l", "i")
FOLD = {k: v.translate(ONE_LETTER) for k, v in FOLD.items()} | {ord("l"): "i"}
WORD = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6)


def fold(text: str) -> str:
    return text.translate(FOLD)


def terms_of(text: str) -> set[str]:
    """The words of a text, each with a space behind it, and the beginnings of its longer words."""
    found = set(WORD.findall(fold(text)))
    return {w + " " for w in found if len(w) > 2} | {w[:n] for w in found for n in STEMS if len(w) > n}


@lru_cache(maxsize=4)
def automaton(terms: tuple[tuple[str, float], ...], harmless: tuple[str, ...]):
    """Finds terms and harmless phrases; a term that is a whole word carries that as a flag."""
    found = ahocorasick.Automaton()
    entries: dict[str, list] = {}
    for term, weight in terms:
        entries.setdefault(term.rstrip(), []).append((weight, term.endswith(" ")))
    for phrase in harmless:
        entries.setdefault(fold(phrase), []).append((None, True))
    for key, values in entries.items():
        found.add_word(key, (len(key), values))
    found.make_automaton()
    return found


@dataclass(frozen=True)
class Model:
    terms: tuple[tuple[str, float], ...]
    harmless: tuple[str, ...] = HARMLESS
    curve: tuple[float, float, float] = (-4.0, 1.5, 1.0)

    def features(self, text: str) -> tuple[float, float]:
        """The weight of the terms found: per thousand words, and in all; both as logarithms."""
        folded = fold(text)
        hits: dict[int, float] = {}
        covered = []
        for end, (size, values) in automaton(self.terms, self.harmless).iter(folded):
            start = end - size + 1
            if start and folded[start - 1].isalnum():
                continue
            ends = end + 1 == len(folded) or not folded[end + 1].isalnum()
            for weight, whole in values:
                if whole and not ends:
                    continue
                if weight is None:
                    covered.append((start, end))
                else:
                    hits[start] = max(weight, hits.get(start, 0.0))
        for start, end in covered:
            for at in [at for at in hits if start <= at <= end] if len(hits) < 50 else range(start, end + 1):
                hits.pop(at, None)
        total = sum(hits.values())
        return (float(np.log1p(1000 * total / (1 + folded.count(" ") + folded.count("\n")))), float(np.log1p(total))) if total else (0.0, 0.0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = np.array([self.features(t.as_py()) for t in texts], float).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + x @ self.curve[1:], -60, 60)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (p - y) + 0.05 * w)
    return tuple(w.tolist())


def holders(sample: DataFrame, label: int, among: frozenset[str] | None = None) -> DataFrame:
    """term and n: how many documents with this label hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(t for text in batch["text"] for t in (terms_of(text.as_py()) if among is None else terms_of(text.as_py()) & among))
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return sample.filter(F.col("label") == label).select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 20_000, least_share: float = 0.015, least_weight: float = 3.5) -> Model:
    """A lexicon and curve from at most ``sample_rows`` labelled documents, none of them held out.

    A term is learned if ``least_share`` of the toxic documents hold it and its
    log odds are at least ``least_weight``. Without toxic or without clean
    documents the built-in list and curve are used.
    """
    lexicon = {fold(w) + " ": DEFAULT_WEIGHT for w in INSULTS}
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    number = dict(sample.groupBy("label").count().collect())
    if len(number) < 2:
        return Model(tuple(sorted(lexicon.items())))
    toxic = dict(holders(sample, 1).filter(F.col("n") >= max(3, least_share * number[1])).collect())
    clean = dict(holders(sample, 0, frozenset(toxic)).collect())
    odds = {t: float(np.log((n + 0.5) / (number[1] + 1)) - np.log((clean.get(t, 0) + 0.5) / (number[0] + 1))) for t, n in toxic.items()}
    learned = {t: w for t, w in odds.items() if w >= least_weight}
    lexicon |= {t: w for t, w in learned.items() if not any(t[:n] in learned for n in STEMS if n < len(t.rstrip()))}
    model = Model(tuple(sorted(lexicon.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([model.features(t.as_py()) for t in batch["text"]], float).reshape(-1, 2)
            yield pa.record_batch([pa.array(x[:, 0]), pa.array(x[:, 1]), batch["label"]], ["density", "total", "y"])

    rows = np.array(sorted(sample.mapInArrow(run, "density double, total double, y int").collect()), float)
    return Model(model.terms, curve=fit_curve(rows[:, :2], rows[:, 2]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1) of each document. Null text counts as empty; repeated rows score alike."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(model.scores(batch["text"]), pa.float64())], [id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, score double")
