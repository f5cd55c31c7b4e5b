"""Benchmark items inside documents, by containment of word shingles.

An item is contained in a document that holds at least ``threshold`` of the
item's distinct five-word shingles. An item of fewer words is one shingle, which
must be there whole. In scripts without spaces each character is a word. Jaccard similarity cannot find a short item
in a long document, so only the item is sketched: its sketch is the
shingles with the smallest hashes (a bottom-k MinHash). Items are partitioned
by size into powers of two. The partition sets k so high that a document which
lacks every sketched shingle must lack more than the threshold allows. So the
search misses no contained item. Each candidate is then confirmed by counting
the item's shingles in the document, as words.

The benchmark is the query set. It is broadcast in blocks of bounded size, and
every document is searched for each block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import words
from starforge.llm.common import text_or_empty

#: A character of a script without spaces, as in ``words.unspaced``, or a run of other letters and digits.
UNSPACED = rb"[\xe3-\xe9]..|\xe0[\xb8-\xbb].|\xe1(?:[\x80\x81\x9e\x9f].|\x82[\x80-\x9f])|\xef[\xa4-\xab].|\xf0[\xa0-\xbf].."
WORD = re.compile(rb"(?:[0-9A-Za-z\x80-\xdf\xe2\xea-\xee\xf1-\xff]|(?!" + UNSPACED + rb")[\xe0\xe1\xef\xf0])+|" + UNSPACED, re.S)
SHINGLE = 5
THRESHOLD = 0.8
BLOCK_BYTES = 8 << 20


def shingle_texts(text: str, size: int = SHINGLE) -> list[bytes]:
    """The shingles of ``size`` words of a text in order; letters A to Z in lower case."""
    found = WORD.findall(text.encode().lower())
    return [b" ".join(found[i: i + size]) for i in range(len(found) - size + 1)]


@dataclass
class Index:
    """The sketches of one block of items. ``common`` says which top bits any sketched hash has, ``sizes`` the words in an item's shingles."""

    ids: list
    sizes: list[int]
    items: list[set[bytes]]
    sketch: np.ndarray
    owner: np.ndarray
    common: np.ndarray
    threshold: float

    @classmethod
    def of(cls, items: list[tuple], threshold: float) -> Index:
        token, owner = words.tokens(pa.array([t for _, t in items], pa.string()), split=True)
        sizes = np.minimum(np.bincount(owner, minlength=len(items)), SHINGLE)
        of_size = [words.shingles(token[sizes[owner] == n], owner[sizes[owner] == n], n) for n in np.unique(sizes).tolist()]
        hashes, text = map(np.concatenate, zip(*of_size))
        order = np.argsort(text, kind="stable")
        parts = np.split(hashes[order], np.searchsorted(text[order], np.arange(1, len(items))))
        sketches = []
        for part in parts:
            distinct = np.unique(part)
            largest = 1 << max(len(distinct) - 1, 0).bit_length()  # of its partition
            sketches.append(distinct[: int((1 - threshold) * largest + 1e-9) + 1])
        sketch, owner = np.concatenate(sketches), np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(sketch, kind="stable")
        common = np.zeros(1 << 16, bool)
        common[sketch >> np.uint64(48)] = True
        sizes = sizes.tolist()
        return cls([i for i, _ in items], sizes, [set(shingle_texts(t, n)) for (_, t), n in zip(items, sizes)], sketch[order], owner[order], common, threshold)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(position of the text, position of the item, shingles found) for every contained item."""
        token, owner = words.tokens(texts, split=True)
        candidates = defaultdict(set)
        for size in set(self.sizes):
            hashes, text = words.shingles(token, owner, size)
            likely = self.common[hashes >> np.uint64(48)]
            hashes, text = hashes[likely], text[likely]
            first, last = np.searchsorted(self.sketch, hashes), np.searchsorted(self.sketch, hashes, "right")
            for i in np.flatnonzero(last > first):
                candidates[int(text[i])].update(self.owner[first[i]: last[i]].tolist())
        for at, items in candidates.items():
            there = {size: set(shingle_texts(texts[at].as_py(), size)) for size in {self.sizes[item] for item in items}}
            for item in sorted(items):
                found = len(self.items[item] & there[self.sizes[item]])
                if found >= self.threshold * len(self.items[item]):
                    yield at, item, found


def indexes(benchmark: DataFrame, item_col: str, text_col: str, threshold: float) -> Iterator:
    """Broadcast indexes over all items with words, in blocks of about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        if part := [(r.item, r.text) for r in part if WORD.search(r.text.encode())]:
            yield benchmark.sparkSession.sparkContext.broadcast(Index.of(part, threshold))


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and item it contains: id, item id, matched, shingles, containment.

    ``shingles`` counts the item's distinct shingles, ``matched`` those found.
    Items without words are never found, nor is anything
    in a text that is empty or null. Repeated rows of ``docs`` give repeated rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, id_col), (benchmark, item_col))]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, matched int, shingles int, containment double"

    def of(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := list(index.value.search(batch["text"])):
                    at, item, matched = zip(*found)
                    sizes = [len(index.value.items[i]) for i in item]
                    yield pa.record_batch([
                        batch["id"].take(pa.array(at)), pa.array([index.value.ids[i] for i in item]), pa.array(matched, pa.int32()),
                        pa.array(sizes, pa.int32()), pa.array(np.divide(matched, sizes))], [id_col, item_col, "matched", "shingles", "containment"])

        return rows.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, item_col, item_text_col, threshold):
        found = found.unionByName(of(index))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    for index in indexes(benchmark, item_col, item_text_col, threshold):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[at for at, *_ in index.value.search(batch[text_col].fill_null(""))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
