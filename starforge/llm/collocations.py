"""Phrases whose words keep company, per language, found by dynamic itemset counting.

A phrase can only be frequent if its parts are. So documents are dealt into shards,
which are read in turn, again and again. Single words are counted from the
start. A longer phrase is counted from the moment both phrases that are one word
shorter have reached the threshold, whatever shard is being read then, and until
every shard has been counted for it once. Short and long phrases are thus
counted in the same reading.

During these readings a phrase is a slot of a fixed number of hashed counters.
Which slots have reached the threshold fits in a bitmap of bounded size. The
bitmaps of now and of one cycle ago tell a task which phrases are to be counted: those that
the new one admits and the old one didn't. Phrases may share a slot, which can
only admit too many. A last reading spells out the phrases that were admitted and counts them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm import words
from starforge.llm.common import cut, text_or_empty

SHARDS = 2
SLOT_BITS = 25
#: Phrases don't reach across these; space and tab part words within a piece.
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
BETWEEN = BREAKS | np.isin(np.arange(256), [9, 32])
FOLD = words.LOWER.astype(np.uint8)
SPACE = pa.scalar(" ", pa.large_string())
NAMES = ["lang", "words", "phrase", "n"]
PAGE = 1 << 17  # counters that travel together


@dataclass
class Part:
    """The words of a part of the texts: their bytes, hashes and texts, and whether the next word follows in the same piece."""

    data: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    follows: np.ndarray

    def strings(self) -> pa.DictionaryArray:
        return words.strings(self.data, ~BETWEEN[self.data], self.begins)[0].dictionary_encode()


def parts(texts: pa.Array) -> Iterator[Part]:
    data, bounds = words.text_bytes(texts)
    for low, high in words.stretches(data, bounds, BREAKS):
        part = FOLD[data[low:high]]
        begins = bounds[np.searchsorted(bounds, low): np.searchsorted(bounds, high)] - low
        edge = BETWEEN[part]
        held = ~edge
        edge[1:] |= edge[:-1]
        edge[begins] = True
        starts = np.flatnonzero(held & edge)  # a word begins behind a separator or where a text does
        edge = np.append(~held[1:], True)
        edge[begins[begins > 0] - 1] = True
        text = np.searchsorted(bounds, starts + low, "right") - 1
        piece = np.searchsorted(np.flatnonzero(BREAKS[part]), starts)
        yield Part(part, begins, words.spans(part, starts, np.flatnonzero(held & edge) + 1, words.SAME), text, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))


@dataclass
class Admitted:
    """The slots that have reached the threshold, as a bitmap."""

    bits: np.ndarray

    def __getitem__(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def runs(part: Part, lang: np.ndarray, longest: int, slot_bits: int) -> Iterator[tuple]:
    """For each length the places where a phrase of it begins, and the slot of the phrase at every word."""
    key = part.hashes ^ words.mix(lang.astype(np.uint64) + np.uint64(1))[part.text]
    inside = np.ones(len(key), bool)
    for size in range(1, longest + 1):
        if size > 1:
            key = words.mix(key[:-1] * np.uint64(words.BASE) + part.hashes[size - 1:])
            inside = inside[:-1] & part.follows[size - 2:]
        yield size, inside, (key >> np.uint64(64 - slot_bits)).astype(np.int64)


def counted(part: Part, lang: np.ndarray, longest: int, slot_bits: int, now: Admitted, before: Admitted | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the places of phrases to count in this reading, and the slots.

    ``before`` is None in the first cycle, when nothing has been counted yet.
    """
    shorter = None
    for size, inside, slots in runs(part, lang, longest, slot_bits):
        if size == 1:
            chosen = np.full(len(slots), before is None)
        else:
            chosen = inside & now[shorter[:-1]] & now[shorter[1:]]
            if before is not None:
                chosen &= ~(before[shorter[:-1]] & before[shorter[1:]])
        shorter = slots
        yield size, np.flatnonzero(chosen), slots


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs; much faster than hashing, as plain numbers sort fast."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.diff(np.append(first, len(values)))


class Counters:
    """How often each slot was counted, up to ``least``. They travel and are stored as compressed pages."""

    def __init__(self, least: int, slots: int) -> None:
        self.least, self.counts = least, np.zeros(slots, np.min_scalar_type(2 * least))

    def add(self, slots: np.ndarray, n: np.ndarray) -> None:
        self.counts[slots] = np.minimum(self.counts[slots] + np.minimum(n, self.least).astype(self.counts.dtype), self.least)

    def merge(self, page: bytes) -> None:
        """Add another page to this one."""
        self.counts += np.frombuffer(pa.decompress(page, self.counts.nbytes, "zstd", asbytes=True), self.counts.dtype)
        np.minimum(self.counts, self.least, out=self.counts)

    def pages(self) -> pa.RecordBatch:
        pages = self.counts.reshape(-1, PAGE)
        used = np.flatnonzero(pages.any(1))
        return pa.record_batch([pa.array(used.astype(np.int32)), pa.array([pa.compress(pages[i].tobytes(), "zstd", asbytes=True) for i in used], pa.binary())], ["page", "counts"])


def frequent_slots(texts: DataFrame, least: int, longest: int, shards: int, slot_bits: int) -> np.ndarray:
    """Read the shards in cycles until every phrase of up to ``longest`` words whose parts are frequent has been counted in all of them.

    Returns a bitmap of the slots with ``least`` or more.
    """
    spark = texts.sparkSession
    history, totals = [np.zeros(1 << slot_bits - 3, np.uint8)], None

    def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counters(least, PAGE)
        for batch in batches:
            for held in batch["counts"]:
                total.merge(held.as_py())
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([pa.compress(total.counts.tobytes(), "zstd", asbytes=True)], pa.binary()),
                               pa.array([np.packbits(total.counts >= least, bitorder="little").tobytes()], pa.binary())], ["page", "counts", "admitted"])

    for step in range(longest * shards):
        now = spark.sparkContext.broadcast(history[step])
        before = spark.sparkContext.broadcast(history[step - shards]) if step >= shards else None

        def run(batches: Iterator[pa.RecordBatch], now=now, before=before) -> Iterator[pa.RecordBatch]:
            admits, admitted, total = Admitted(now.value), before and Admitted(before.value), Counters(least, 1 << slot_bits)
            for batch in words.slices(batches, "text"):
                for part in parts(batch["text"]):
                    for _, at, slots in counted(part, batch["lang_key"].to_numpy(), longest, slot_bits, admits, admitted):
                        if len(at):
                            total.add(*tally(slots[at].astype(np.int32)))
            yield total.pages()

        found = texts.filter(F.col("shard") == step % shards).select("text", "lang_key").mapInArrow(run, "page int, counts binary")
        both = found if totals is None else found.unionByName(totals.select("page", "counts"))
        totals = cut(both.groupBy("page").applyInArrow(merged, "page int, counts binary, admitted binary"))
        bits = np.zeros_like(history[-1]).reshape(-1, PAGE // 8)
        for page, held in totals.select("page", "admitted").collect():
            bits[page] = np.frombuffer(held, np.uint8)
        history.append(bits.ravel())
    return history[-1]


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3, lang_col: str = "lang", text_col: str = "text",
                  shards: int = SHARDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """lang, words, phrase and n of every phrase of 1 to ``longest`` words that occurs ``least`` times or more in its language.

    A row with the empty phrase, of 0 words, gives the words of the language in all.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(text_or_empty(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)))
    known = docs.sparkSession.sparkContext.broadcast(frequent_slots(texts, least, longest, shards, slot_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        admits = Admitted(known.value)
        for batch in words.slices(batches, "text"):
            names = batch["lang"].dictionary_encode()
            of_row = names.indices.to_numpy()
            for part in parts(batch["text"]):
                number, dictionary = (found := part.strings()).indices.to_numpy(), found.dictionary
                code, width = of_row[part.text].astype(np.int64), max(len(dictionary), 1)
                total = np.bincount(code, minlength=len(names.dictionary))
                yield pa.record_batch([names.dictionary, pa.array(np.zeros(len(total), np.int32)), pa.array([""] * len(total)), pa.array(total)], NAMES)
                for size, inside, slots in runs(part, batch["lang_key"].to_numpy(), longest, slot_bits):
                    at = np.flatnonzero(inside & admits[slots])
                    at = at[code[at] >= 0]  # a phrase is known by the number of its beginning and its last word
                    phrase = pa.array(code[at] * width + number[at + size - 1]).dictionary_encode()
                    begins, last = np.divmod(phrase.dictionary.to_numpy(), width)
                    last = dictionary.take(pa.array(last)).cast(pa.large_string())
                    of, spelled = (begins, last) if size == 1 else (of[begins], pc.binary_join_element_wise(spelled.take(pa.array(begins)), last, SPACE))
                    n = np.bincount(phrase.indices.to_numpy(), minlength=len(begins))
                    yield pa.record_batch([names.dictionary.take(pa.array(of)), pa.array(np.full(len(of), size, np.int32)), spelled.cast(pa.string()), pa.array(n)], NAMES)
                    code = np.full(len(slots), -1, np.int64)
                    code[at] = phrase.indices.to_numpy()

    spelled = texts.select("text", "lang", "lang_key").mapInArrow(run, "lang string, words int, phrase string, n long")
    return spelled.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0) & (F.col("n") > 0))


def scored(counts: DataFrame, longest: int) -> DataFrame:
    """The phrases of two words or more with their weakest cut: a (own count), l and r (counts of the two parts) and score."""
    phrases = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    parts = counts.filter("words > 0")
    cuts = reduce(DataFrame.unionByName, [
        phrases.filter(F.col("words") > k).withColumns({
            "cut": F.lit(k), "head": F.substring_index("phrase", " ", k), "tail": F.expr(f"substring_index(phrase, ' ', {k} - words)")})
        for k in range(1, longest)])
    both = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), wide["l"] * wide["r"])
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return both.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "words", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, swallowed: float = 0.5,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Columns: lang, rank, phrase, a, l, r, n, score. A phrase of 2 to ``longest``
    words counts if it occurs ``least`` times (a). It is cut in two where that
    attracts least: score = a * a / (l * r) in millionths, with l and r the
    counts of the parts. A phrase goes if a longer one that holds it is at least ``swallowed``
    times as frequent. n counts the words of the language. Null languages
    are ``und``, null texts empty; repeated rows count each time.
    """
    counts = cut(phrase_counts(docs, least, longest, lang_col, text_col))
    longer = counts.filter("words > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    stay = scored(counts, longest).join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * round(100 * swallowed)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # the best of each part first, so that no task gets all of a language
        stay = stay.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    total = counts.filter("words = 0").select("lang", "n")
    return stay.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
