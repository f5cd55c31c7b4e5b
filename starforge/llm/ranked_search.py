"""The best documents for each query text, ranked by weighted terms, without scoring every document.

The terms of the queries are looked up in all documents once; what is found is
written as an index. Blocks of documents are then searched by the method known
as NRA, "no random access". In a block, each term has a list of the documents that
hold it, highest score first. A query reads the lists of its terms in step, from
the top. A document's score so far is its lower bound. Its upper bound adds
what the lists it hasn't been seen in can still give. Documents that can't reach
the best ones found so far drop out, and reading goes on until those that can
are known in full. The best of all blocks are merged.

Queries are the given set, handled in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starforge.llm import words
from starforge.llm.common import cut, text_or_empty

BLOCK_BYTES = 8 << 20
DEPTH = 256
SEPARATORS = words.WORDS == 0


def terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The terms of the texts, A to Z in lower case, and the position of the text of each; part by part."""
    data, bounds = words.text_bytes(texts)
    for low, high in words.stretches(data, bounds, SEPARATORS):
        part = words.LOWER.astype(np.uint8)[data[low:high]]
        begins = bounds[np.searchsorted(bounds, low): np.searchsorted(bounds, high)] - low
        found, starts = words.strings(part, ~SEPARATORS[part], begins)
        yield found, np.searchsorted(bounds, starts + low, "right") - 1


@dataclass
class Queries:
    """Query texts as the numbers of their distinct terms in ``vocabulary``."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        found = list(terms(pa.array([text for _, text in rows], pa.string())))
        term = pa.concat_arrays([t for t, _ in found] or [pa.array([], pa.large_binary())]).dictionary_encode()
        owner = np.concatenate([o for _, o in found] or [np.zeros(0, int)])
        numbers = term.indices.to_numpy()
        return cls([i for i, _ in rows], term.dictionary, [np.unique(numbers[owner == i]) for i in range(len(rows))])


def postings(docs: DataFrame, vocabulary) -> DataFrame:
    """id, how many terms each document has, and which of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            size, keys = np.zeros(len(batch), np.int64), []
            known = vocabulary.value
            for found, text in terms(batch["text"]):
                size += np.bincount(text, minlength=len(batch))
                number = pc.index_in(found, known).fill_null(-1).to_numpy()
                keys.append((text * len(known) + number)[number >= 0])
            held, times = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
            ends = pa.array(np.searchsorted(held, np.arange(len(batch) + 1) * len(known)).astype(np.int32))
            yield pa.record_batch([
                batch["id"], pa.array(size), pa.ListArray.from_arrays(ends, pa.array((held % max(len(known), 1)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(times))], ["id", "size", "terms", "times"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, size long, terms array<int>, times array<long>")


def exact(values: np.ndarray, *factors: int) -> np.ndarray:
    """The values times the factors, in Python's whole numbers where 64 bits could be too few."""
    factor = math.prod(factors)
    return (values if int(values.max(initial=0)) * factor < 1 << 63 else values.astype(object)) * factor


@dataclass
class Search:
    """One pass over blocks of documents. ``best`` keeps, for each query, the ``top`` best so far."""

    queries: Queries
    weights: np.ndarray
    documents: int
    words: int
    top: int
    best: list[list[tuple]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.best = [[] for _ in self.queries.ids]

    def read(self, batch: pa.RecordBatch) -> None:
        """Search one block of documents for every query."""
        size = batch["size"].to_numpy()
        length = (10 + exact(size, 90, self.documents) // max(self.words, 1)).astype(np.int64)
        doc = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy())
        term, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
        impact = self.weights[term] * (10 ** 9 * times // (1000 * times + 8 * length[doc]))
        order = np.lexsort((-impact, term))
        doc, impact = doc[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        for query, held in enumerate(self.queries.terms):
            self.rank(query, starts[held], starts[held + 1], doc, impact, batch["id"])

    def rank(self, query: int, at: np.ndarray, ends: np.ndarray, doc: np.ndarray, impact: np.ndarray, ids: pa.Array) -> None:
        """Read the lists from ``at`` to ``ends`` in step until every document that can be among the best is known in full."""
        best = self.best[query]
        lower, read, depth, first = np.zeros(len(ids), np.int64), [], DEPTH, at
        while True:
            upto = np.minimum(first + depth, ends)
            parts = [slice(i, j) for i, j in zip(at.tolist(), upto.tolist()) if i < j]
            for part in parts:  # a document stands once in each list
                lower[doc[part]] += impact[part]
            at, depth = upto, depth * 4
            left = at < ends
            bound = np.zeros(len(at), np.int64)
            bound[left] = impact[at[left]]
            least = max(-best[-1][0] if len(best) == self.top else 1, int(np.partition(lower, -self.top)[-self.top]) if len(lower) >= self.top else 1)
            upper = lower + bound.sum()
            for i, j, most in zip(first.tolist(), at.tolist(), bound.tolist()):
                if most:
                    upper[doc[i:j]] -= most
            able = np.flatnonzero(upper >= least)
            if not len(able) or (upper[able] == lower[able]).all():
                break
        found = [(-score, i is None, i) for score, i in zip(lower[able].tolist(), ids.take(pa.array(able)).to_pylist())]
        self.best[query] = heapq.nsmallest(self.top, best + found)


def blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The rows of (id, text) in blocks of about ``BLOCK_BYTES`` of text."""
    count = (queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(count):
        rows = queries.filter(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()
        yield sorted(((r.id, r.text) for r in rows), key=lambda r: (r[0] is None, r))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """query id, rank (from 1), document id and score of the ``top`` documents that score highest for each query.

    Only scores above 0 count, so a query without terms, or whose terms no
    document holds, has no rows. Equal scores rank by document id; a document
    without an id comes last among them. Null texts are empty. Rows that repeat
    an id are documents, or queries, of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((queries, query_col), (docs, id_col))]
    item_type = to_arrow_type(queries.schema[query_col].dataType)
    schema = f"block int, query int, `{query_col}` {kinds[0]}, id {kinds[1]}, score long"

    def of(number: int, asked: Queries) -> DataFrame:
        index = cut(postings(rows, spark.sparkContext.broadcast(asked.vocabulary)))
        documents, total = index.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = np.zeros(len(asked.vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        search = spark.sparkContext.broadcast(Search(asked, weights, documents, total, top))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine = Search(asked := search.value.queries, search.value.weights, search.value.documents, search.value.words, search.value.top)
            kind = pa.null()
            for batch in batches:
                kind = batch["id"].type
                mine.read(batch)
            found = [(number, query, asked.ids[query], i, -score) for query, best in enumerate(mine.best) for score, _, i in best]
            if found:
                block, query, item, ids, score = zip(*found)
                yield pa.record_batch([pa.array(block, pa.int32()), pa.array(query, pa.int32()), pa.array(item, item_type), pa.array(ids, kind), pa.array(score, pa.int64())],
                                      ["block", "query", query_col, "id", "score"])

        return index.mapInArrow(run, schema)

    found = [of(number, Queries.of(block)) for number, block in enumerate(
        blocks(queries.select(F.col(query_col).alias("id"), text_or_empty(query_text_col).alias("text")))) if block]
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema)).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select(query_col, "rank", F.col("id").alias(id_col), "score")
