"""Hashes of all words of a batch of texts at once, computed on the bytes of the batch.

A token is a run of bytes of one class. Letters are folded to lower case where
asked, for A to Z only. A token's hash is a polynomial in its bytes modulo 2**64,
read off two prefix sums, so no Python object is made for a word. Equal tokens
have equal hashes; different ones may rarely meet, so callers confirm matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Classes of bytes: 0 separates tokens. All bytes of letters beyond ASCII count as letters.
WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
WORDS_AND_SIGNS = np.array([1 if b >= 128 or chr(b).isalnum() else 2 * (b > 32) for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
SAME = np.arange(256, dtype=np.uint64)

#: First bytes of the characters that ``unspaced`` looks for.
LEADS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])

BASE = 0x9E3779B97F4A7C15
STEP = 1 << 19
SLICE_BYTES = 4 << 20
_powers = [np.ones(1, np.uint64)] * 2


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n; kept for the next batch up to the usual length."""
    global _powers
    if n <= len(_powers[0]):
        return _powers[0], _powers[1]
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(max(n, STEP + 4096), base, np.uint64)
        factors[0] = 1
        made.append(np.cumprod(factors, dtype=np.uint64))
    if n <= STEP + 4096:
        _powers = made
    return made[0], made[1]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts without nulls, and where each text begins, with the end of the last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``SLICE_BYTES`` at most; a longer text comes alone."""
    for batch in batches:
        ends, low = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + SLICE_BYTES, "right")))
            yield batch.slice(low, high - low)
            low = high


def stretches(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where to cut the bytes of texts into parts of about ``SLICE_BYTES``: at a text's end, or behind a byte of ``breaks``."""
    low = 0
    while low < len(data):
        high, reach = len(data), low + SLICE_BYTES
        while reach < len(data):
            texts = bounds[np.searchsorted(bounds, reach, "right") - 1]
            inside = np.flatnonzero(breaks[data[low:reach]][::-1])
            high = max(int(texts), reach - int(inside[0]) if len(inside) else 0)
            if high > low:
                break
            high, reach = len(data), reach + SLICE_BYTES
        yield low, high
        low = high


def strings(data: np.ndarray, held: np.ndarray, begins: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The runs of held bytes, cut also where texts begin, as byte strings, and where each starts."""
    first = held.copy()
    first[1:] &= ~held[:-1]
    first[begins] = held[begins]
    starts = np.flatnonzero(first)
    offsets = np.cumsum(held, dtype=np.int64)[starts] - 1
    kept = data[held]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(offsets, len(kept))), pa.py_buffer(kept)]), starts


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces between words begin and end: Han, Kana, Thai, Lao, Khmer, Burmese."""
    at = np.flatnonzero(LEADS[data[:-2]])
    one, two, three = data[at], data[at + 1], data[at + 2]
    held = (one >= 0xE3) & (one <= 0xE9) | (one == 0xE0) & (two >= 0xB8) & (two <= 0xBB) | (one == 0xEF) & (two >= 0xA4) & (two <= 0xAB)
    held |= (one == 0xE1) & (np.isin(two, [0x80, 0x81, 0x9E, 0x9F]) | (two == 0x82) & (three < 0xA0)) | (one == 0xF0) & (two >= 0xA0)
    return at[held], at[held] + 3 + (one[held] == 0xF0)


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """The hash of the bytes of each span; spans are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), STEP)), len(starts)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        low, high = starts[i], ends[j - 1]
        up, down = powers(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((fold[data[low:high]] + np.uint64(1)) * up[: high - low], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
    return mix(hashes)


def tokens(texts: pa.Array, classes: np.ndarray = WORDS, fold: np.ndarray = LOWER, split: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token in order, and the position in ``texts`` of the text it stands in.

    With ``split`` each character of a script without spaces is a token.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kind = classes[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[bounds[bounds < len(data)]] = True
    if split:
        begins, ends = unspaced(data)
        edge[begins] = True
        edge[ends[ends < len(data)]] = True
    edges = np.flatnonzero(edge)
    held = kind[edges] != 0
    starts, ends = edges[held], np.append(edges[1:], len(data))[held]
    return spans(data, starts, ends, fold), np.searchsorted(bounds, starts, "right") - 1


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` tokens within one text, and the position of that text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k: k + n]
    inside = text[:n] == text[size - 1:]
    return mix(total[inside]), text[:n][inside]
