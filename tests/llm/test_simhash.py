import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starforge.llm import simhash
from starforge.llm.simhash import fingerprint, links, near_duplicates
from tests.llm.rows import ODD, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable, comparing every pair."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, f in prints.items():
            for j, g in prints.items():
                if (f ^ g).bit_count() <= 3 and root[j] < root[i]:
                    root[i] = root[j]
                    changed = True
    return root


def test_groups_match_comparing_every_pair(spark):
    rng = random.Random(5)
    rows = [r for r in ODD if r[0] != 5]
    for i in range(40):
        words = [rng.choice("ABCDefgh") * rng.randint(1, 9) for _ in range(rng.choice([1, 2, 3, 300]))]
        for copy in range(3):
            words[rng.randrange(len(words))] = "changed"
            rows.append((100 * copy + i + 10, "\x0b".join(words) + " \x85", "en", "a"))
    prints = {doc: plain_fingerprint(text) for doc, text, *_ in rows}
    got = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups(prints)
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("stretch, group", [(50, 1 << 16), (1 << 17, 64)])
def test_links_reach_all_near_fingerprints(spark, monkeypatch, stretch, group):
    """Also where many fingerprints share their first bits, so that their pairs of nodes are dealt out again."""
    monkeypatch.setattr(simhash, "STRETCH", stretch)
    monkeypatch.setattr(simhash, "GROUP", group)
    monkeypatch.setattr(simhash, "SHARES", 1)
    levels = []
    monkeypatch.setattr(simhash, "links_within", lambda pairs, depth, bits, whole=simhash.links_within: levels.append(depth) or whole(pairs, depth, bits))
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 700, dtype=np.uint64) * np.uint64(2)
    base[:500] >>= np.uint64(20)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 6), False)) for b in base for _ in range(2)]
    values = sorted({*map(int, base), *near})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = {v: v for v in values}
    edges = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links(spark.createDataFrame(signed, "fp long"), 3).collect()]

    assert (len(levels) > 4) == (group == 64)

    def top(v):
        while found[v] != v:
            v = found[v]
        return v

    for a, b in edges:
        assert a in found and b in found
        found[max(top(a), top(b))] = min(top(a), top(b))
    array = np.array(values, np.uint64)
    whole = {v: v for v in values}
    linked, whole_top = 0, lambda v: v if whole[v] == v else whole_top(whole[v])
    for v in values:
        for w in array[np.bitwise_count(array ^ np.uint64(v)) <= 3].tolist():
            whole[max(whole_top(v), whole_top(w))] = min(whole_top(v), whole_top(w))
            linked += v != w
    assert linked > 500 and {v: top(v) for v in values} == {v: whole_top(v) for v in values}


def test_fingerprint_of_few_words():
    assert fingerprint("") == fingerprint(" \n") == 0
    assert fingerprint("One  TWO") == xxh64_intdigest(b"one two", 42)
