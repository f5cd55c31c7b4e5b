import os
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from starforge.llm.packing import END_OF_DOCUMENT, closest_fill, pack
from tests.llm.rows import ODD, documents


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids + [END_OF_DOCUMENT] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_closest_fill_matches_trying_all_counts():
    rng = np.random.default_rng(4)
    for _ in range(60):
        counts = np.zeros(40, np.int64)
        counts[rng.integers(3, 40, 4)] = rng.integers(1, 4, 4)
        room = int(rng.integers(1, 39))
        lengths = np.flatnonzero(counts)
        best = max(t for c in product(*[range(counts[x] + 1) for x in lengths]) if (t := int(np.dot(c, lengths))) <= room)
        used = closest_fill(counts, room)
        assert sum(k * n for k, n in used.items()) == best and all(n <= counts[k] for k, n in used.items())


def test_packing_keeps_every_token_once_with_no_padding(spark):
    rows = ODD + [(100 + i, "some words <|endoftext|> 12 don't\r\n  " * (i % 37), "en", "a") for i in range(200)] + [(400, " " * 20_000, "", "")]
    pieces = pack(documents(spark, rows), capacity=256, pool_pieces=40).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length
        docs[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    texts = defaultdict(list)
    for (doc, *_), ids in zip(rows, reference_ids([r[1] or "" for r in rows])):
        texts[doc].append(ids)
    for doc, want in texts.items():
        if len(want) == 1:
            assert sum((ids for _, ids, _ in sorted(docs[doc])), []) == want[0]
            assert {total for *_, total in docs[doc]} == {len(want[0])}
        assert sum(len(ids) for _, ids, _ in docs[doc]) == sum(map(len, want))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256 and ends & ends - 1 == 0
    assert pack(documents(spark, [])).count() == 0


def test_endless_white_space_gets_the_same_ids(spark):
    texts = ["a" + " " * 2_000_000, "\n" * 2_000_000 + "b"]
    want = dict(enumerate(reference_ids(texts)))
    got = defaultdict(list)
    for p in sorted(pack(documents(spark, [(i, t, "", "") for i, t in enumerate(texts)])).collect(), key=lambda p: p.start):
        got[p.doc_id] += np.frombuffer(p.tokens, "<u4").tolist()
    assert got == want
