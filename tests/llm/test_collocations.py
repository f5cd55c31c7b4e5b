"""Phrases against a plain count. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from starforge.llm import collocations, words
from tests.llm.rows import ODD, documents

UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, top=2000, least=10, longest=3, swallowed=50):
    counts = {}
    for _, text, lang, _ in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            mine[()] += len(found)
            for size in range(1, longest + 1):
                mine.update(tuple(found[i: i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= swallowed * f[p[i:j]]}
        best = []
        for p, a in phrases.items():
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in gone:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, f[()], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["New", "york", "city", "été", "l'eau", "😀", "of", "the"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = []
    for i in range(500):
        text = rng.choices(vocabulary, weights, k=rng.choice([1, 8, 60]))
        for _ in range(len(text) // 15):
            text.insert(rng.randrange(len(text)), rng.choice(["red tape", "once upon a time", "HOT\tdog", "a  b\nc", "x. y"]))
        text = "".join(w + rng.choice([" "] * 8 + [", ", ".", "\r\n", " \t"]) for w in text)
        made.append((100 + i, text, rng.choice(["en", "en", "de", None, "und"]), "a"))
    return made + made[:60] + [(7000 + i, made[2][1], "en", "a") for i in range(100)] + ODD


def result(spark, rows, **options):
    found = collocations.collocations(documents(spark, rows), **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def test_phrases_equal_those_of_a_plain_count(spark, rows):
    found = result(spark, rows)
    assert len(found) > 100 and found == plain(rows)


def test_crowded_counters_many_shards_and_short_parts_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    counts = {(r.lang, r.phrase): r.n for r in collocations.phrase_counts(documents(spark, rows), 5, 4, shards=3, slot_bits=17).collect()}
    assert counts == {(r.lang, r.phrase): r.n for r in collocations.phrase_counts(documents(spark, rows), 5, 4).collect()}


def test_longer_phrases_and_a_small_top(spark, rows):
    assert result(spark, rows, top=7, least=6, longest=4) == plain(rows, 7, 6, 4)


def test_no_documents(spark):
    assert result(spark, []) == []
