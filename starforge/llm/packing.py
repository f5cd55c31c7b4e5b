"""Packing of tokenized documents into sequences of fixed length with hardly any padding.

Each partition packs its own documents. A document longer than a sequence
fills whole sequences first; what remains of it, and every shorter document,
waits in a pool of bounded size. A sequence starts with the longest waiting
piece. The rest is filled by minimum bin slack: a bit set of all sums that the
waiting lengths can reach is built length by length, the sum closest to the
free room is taken, and going back through the bit sets tells how many pieces
of each length make it up. Where no choice fills a sequence exactly, one more
piece is cut at its end. A partition's last tokens, too few for a sequence, go
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.common import text_or_empty

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
SCHEMA = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def encoding(ranks: str, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content and the tokens added to it; built once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=dict(added),
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})


@lru_cache(maxsize=1)
def patient(config: str) -> Tokenizer:
    """The same tokenizer in a slower form, for texts that the fast one gives up on."""
    return Tokenizer.from_str(config)


def token_ids(text: str, ranks: str, config: str, added: tuple[tuple[str, int], ...]) -> list[int]:
    try:
        return encoding(ranks, added).encode(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row are too many for it
        return patient(config).encode(text, add_special_tokens=False).ids


def closest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without passing it; ``counts`` is by length."""
    sums, steps, mask = 1, [], (1 << room + 1) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        steps.append((length, sums))
        left, times = min(int(counts[length]), room // length), 1
        while left > 0:
            times = min(times, left)
            sums |= sums << times * length
            left, times = left - times, times * 2
        sums &= mask
        if sums >> room:
            break
    target, used = sums.bit_length() - 1, {}
    for length, without in reversed(steps):
        while not without >> target & 1:
            target -= length
            used[length] = used.get(length, 0) + 1
    return used


class Packer:
    """Packs a stream of documents; yields (doc, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int, pool_pieces: int):
        self.capacity, self.pool_pieces = capacity, pool_pieces
        self.waiting: dict[int, list] = defaultdict(list)
        self.counts = np.zeros(capacity + 1, np.int64)
        self.sequence = -1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self.place([(doc, start, ids[start: start + self.capacity], len(ids))])
        if whole < len(ids):
            self.wait((doc, whole, ids[whole:], len(ids)))
        if self.counts.sum() >= self.pool_pieces:
            while self.counts.sum() > self.pool_pieces // 2:
                yield from self.place(self.fill(self.capacity))

    def wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.counts[len(piece[2])] += 1

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        return self.waiting[length].pop()

    def fill(self, room: int) -> list[tuple]:
        """Waiting pieces of ``room`` tokens in all; as many must wait. If no choice is exact, a piece is cut."""
        pieces, fitting = [], np.flatnonzero(self.counts[: room + 1])
        if len(fitting):
            pieces.append(self.take(int(fitting[-1])))
            room -= int(fitting[-1])
            for length, times in closest_fill(self.counts, room).items():
                pieces += [self.take(length) for _ in range(times)]
                room -= length * times
        if room:
            doc, start, ids, total = self.take(int(np.flatnonzero(self.counts)[0]))
            pieces.append((doc, start, ids[:room], total))
            self.wait((doc, start + room, ids[room:], total))
        return pieces

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        self.sequence += 1
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequence, offset
            offset += len(ids)

    def finish(self) -> Iterator[tuple]:
        """Place all that waits: whole sequences, then one for each power of two in the remainder."""
        left = int(np.dot(self.counts, np.arange(self.capacity + 1)))
        while left:
            room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            yield from self.place(self.fill(room))
            left -= room


def pack(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 2048, pool_pieces: int = 4096) -> DataFrame:
    """One row per piece of a document: id, start, length, tokens, doc_tokens, sequence_id, offset.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers;
    each document ends with the id 1, so an empty or null text is one token
    long. Start and length count a document's tokens. A sequence is the rows of
    one ``sequence_id`` by ``offset``. Repeated rows are packed once each.
    ``tokenizer_dir`` (by default $TOKENIZER_DIR) holds ``byte_bpe_50k.tiktoken``,
    and ``byte_bpe_50k.json`` with the added tokens. Those, such as
    ``<|endoftext|>``, are one token each where they stand in a text.

    ``docs`` should come from a table: rows must arrive in the same order when
    a lost partition is computed anew.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # under 1 MB, whatever the corpus
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        config = file.read()
    added = tuple((token["content"], token["id"]) for token in json.loads(config)["added_tokens"])
    config = docs.sparkSession.sparkContext.broadcast(config)  # a few MB, whatever the corpus
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, pool_pieces)
        first = TaskContext.get().partitionId() << 33
        kind = None

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            docs, starts, ids, totals, sequences, offsets = zip(*pieces)
            return pa.record_batch({
                id_col: pa.array(docs, kind), "start": pa.array(starts, pa.int64()), "length": pa.array(map(len, ids), pa.int64()),
                "tokens": pa.array([x.tobytes() for x in ids], pa.binary()), "doc_tokens": pa.array(totals, pa.int64()),
                "sequence_id": pa.array([first + x for x in sequences], pa.int64()), "offset": pa.array(offsets, pa.int64())})

        done: list[tuple] = []
        for batch in batches:
            kind = batch.schema.field("id").type
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.array([*token_ids(text.as_py(), ranks.value, config.value, added), END_OF_DOCUMENT], "<u4")
                done += packer.add(doc, ids)
                if len(done) >= 2000:
                    yield table(done)
                    done = []
        done += packer.finish()
        if done:
            yield table(done)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {SCHEMA}")
