"""SimHash fingerprints of documents and the groups they form.

A fingerprint bit is 1 if it is set in over half of the hashes of a document's
word shingles, repeats included. Two fingerprints that differ in at most
``max_bits`` bits are linked, and linked fingerprints form components.

Links are found by joining a binary trie of the distinct fingerprints with
itself. Pairs of nodes are walked down together, the bits in which their paths
differ are added up, and a pair is given up as soon as they exceed the budget.
The top levels of this walk are spread over the cluster: fingerprints are
dealt to the pairs of top nodes that are within the budget, and each such pair
is one group of rows. A pair that holds far more than its share, as many versions
of one text can, is dealt out again a few levels further down. Within a group the
walk goes level by level over arrays, in stretches of bounded length. A group reports a spanning tree of its links:
never more rows than fingerprints, however many are near each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.common import broadcast_if_small, cut, text_or_empty
from starforge.operators.components import component_roots

SEED = 42
BITS = 64
STRETCH = 1 << 17
#: A pair of nodes is dealt out again, ``LEVELS`` further down, if it has more than ``GROUP`` fingerprints and ``SHARES`` times a node's share.
GROUP = 1 << 16
SHARES = 8
LEVELS = 4


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text, as an unsigned 64-bit number; 0 without words.

    Words are separated by ASCII white space, with A to Z in lower case. A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for low in range(0, total, STRETCH):
        high = min(total, low + STRETCH)
        hashes = np.array([xxh64_intdigest(joined[a: b - 1], SEED) for a, b in zip(ends[low:high], ends[low + size: high + size])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes())


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """id and fp (the fingerprint's 64 bits as a long) per document."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(values.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def near_pairs(prints: np.ndarray, start: list[tuple[int, int, int, int, int]], depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_bits`` below the given pairs of trie nodes, in stretches.

    ``prints`` is sorted and distinct; a node at a depth is a range of it. A
    pair is (first low, first high, second low, second high, differing bits),
    with both ranges equal where a node meets itself.
    """
    work = [(depth, np.array(start, np.int64).reshape(-1, 5).T)]
    ones: dict[int, np.ndarray] = {}
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > STRETCH:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, _ = pairs
        few = ((a1 - a0) * (b1 - b0) <= 16) | (depth == BITS)
        if few.any():
            leaf = pairs[:, few]
            wide = leaf[3] - leaf[2]
            times = (leaf[1] - leaf[0]) * wide
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            wide = np.repeat(wide, times)
            one, two = np.repeat(leaf[0], times) + nth // wide, np.repeat(leaf[2], times) + nth % wide
            near = (one < two) & (np.bitwise_count(prints[one] ^ prints[two]) <= max_bits)
            yield one[near], two[near]
            pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum(prints >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64))
        a0, a1, b0, b1, bits = pairs
        am, bm = a1 - (ones[depth][a1] - ones[depth][a0]), b1 - (ones[depth][b1] - ones[depth][b0])
        other = a0 != b0  # a node that meets itself has the mixed pair once
        below = np.hstack([np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
                           np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, other]])
        work.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]))


def spanning_links(prints: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``pairs`` connects: each position, and the smallest one it reaches."""
    root = np.arange(len(prints))
    for one, two in pairs:
        while True:
            a, b = root[one], root[two]
            apart = a != b
            if not apart.any():
                break
            one, two, a, b = one[apart], two[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return moved, root[moved]


def node_pairs(prints: DataFrame, depth: int, levels: int, max_bits: int) -> DataFrame:
    """fp, mask, node: each fingerprint in all pairs of trie nodes, ``levels`` below ``depth``, that it can have links in.

    ``mask`` says in which bits the paths of the two nodes differ, and ``node`` is
    the smaller one. ``prints`` has the mask of the pair at ``depth``.
    """
    steps = [sum(1 << i for i in bits) for n in range(min(max_bits, levels) + 1) for bits in combinations(range(levels), n)]
    top = F.shiftrightunsigned("fp", BITS - depth - levels) if depth + levels else F.lit(0).cast("long")
    below = prints.select("fp", "mask", F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step"))
    below = below.select("fp", F.shiftleft("mask", levels).bitwiseOR(F.col("step")).alias("mask")).filter(F.bit_count("mask") <= max_bits)
    return below.select("fp", "mask", F.least(top, top.bitwiseXOR(F.col("mask"))).alias("node"))


def links_within(pairs: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Links a, b that connect what is near each other in each pair of nodes at ``depth``."""
    def run(group: pa.Table) -> pa.Table:
        mine = np.sort(group["fp"].to_numpy().view(np.uint64))
        node, mask = group["node"][0].as_py(), group["mask"][0].as_py()
        start = (0, len(mine), 0, len(mine), 0)
        if mask:
            split = int(np.searchsorted(mine >> np.uint64(BITS - depth), node, "right"))
            start = (0, split, split, len(mine), mask.bit_count())
        both = start[1] > start[0] and start[3] > start[2]
        one, two = spanning_links(mine, near_pairs(mine, [start] if both else [], depth, max_bits))
        return pa.table({"a": mine[one].view(np.int64), "b": mine[two].view(np.int64)})

    return pairs.groupBy("node", "mask").applyInArrow(run, "a long, b long")


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between the distinct values of the column fp, enough to connect every two within ``max_bits``."""
    distinct = cut(prints.select("fp").distinct())
    total = distinct.count()
    depth = max(0, total.bit_length() // 2 - 4)  # groups and copies of a row both grow with the root
    largest = max(GROUP, SHARES * (total >> depth))
    pairs = node_pairs(distinct.withColumn("mask", F.lit(0).cast("long")), 0, depth, max_bits)
    found = []
    while not (large := cut(pairs.groupBy("node", "mask").count().filter(F.col("count") > largest).select("node", "mask"))).isEmpty():
        large = broadcast_if_small(large)
        found.append(links_within(pairs.join(large, ["node", "mask"], "left_anti"), depth, max_bits))
        pairs = cut(node_pairs(pairs.join(large, ["node", "mask"], "left_semi"), depth, LEVELS, max_bits))
        depth += LEVELS
    return reduce(DataFrame.unionByName, found, links_within(pairs, depth, max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, fp (the fingerprint as a long), component_id.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Texts without words, null ones among them, have the fingerprint 0
    and are linked like any other. Repeated rows share a component.
    """
    prints = cut(fingerprints(docs, id_col, text_col, shingle))
    least = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = component_roots(links(prints, max_bits)).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    member = least.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    member = cut(member)
    smallest = member.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = member.join(smallest, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
