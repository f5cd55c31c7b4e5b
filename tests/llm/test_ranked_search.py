"""Ranking against a plain version that scores every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from starforge.llm import ranked_search
from tests.llm.rows import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain(docs, items, top=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    number, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 10 + 90 * sum(c.values()) * number // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 300]))) for _ in range(700)]
    texts += [texts[3]] * 40 + ["W1,w2;É été été", "été" * 3, "??? ... \t"]
    rows = [(1000 + i, t, "en", "a") for i, t in enumerate(texts)] + [(None, texts[5], "en", "a")] + ODD
    rng.shuffle(rows)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 30])))) for i in range(25)]
    return rows, items + [(90, texts[3]), (91, None), (92, "..."), (93, "unseen"), (94, "ÉTÉ été Long WORDS of")]


def result(spark, rows, items, **options):
    found = ranked_search.best_documents(documents(spark, rows, 3), spark.createDataFrame(items, "item_id long, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("depth", [1, 256])
def test_best_documents_equal_those_of_a_full_ranking(spark, corpus, monkeypatch, depth):
    monkeypatch.setattr(ranked_search, "DEPTH", depth)
    rows, items = corpus
    assert result(spark, rows, items) == plain([r[:2] for r in rows], items)


def test_queries_in_several_blocks_and_other_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 600)
    rows, items = corpus
    assert result(spark, rows, items, top=3) == plain([r[:2] for r in rows], items, 3)


def test_reading_stops_early_and_misses_nothing():
    """Ten documents with every term of the query settle it, so a later block is read to the first depth only."""
    import numpy as np
    import pyarrow as pa

    queries = ranked_search.Queries.of([(1, "a b")])
    search = ranked_search.Search(queries, np.array([100, 100]), 2000, 20_000, 10)

    def block(ids, terms, times):
        return pa.record_batch([pa.array(ids), pa.array([10] * len(ids)), pa.array([terms] * len(ids), pa.list_(pa.int32())),
                                pa.array([times] * len(ids), pa.list_(pa.int64()))], ["id", "size", "terms", "times"])

    search.read(block(range(10), [0, 1], [5, 5]))
    before = list(search.best[0])
    search.read(block(range(100, 1100), [0], [1]))
    assert search.best[0] == before and len(before) == 10


def test_empty_tables(spark, corpus):
    rows, items = corpus
    assert result(spark, [], items) == [] and result(spark, rows, []) == []
