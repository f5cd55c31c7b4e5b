"""Language of held-out documents in made-up languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import language
from starforge.llm.labelled import held_out
from tests.llm.rows import ODD, documents

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["sch", "ein", "ung", "ver", "ü"], "cc": ["ция", "но", "ст", "ра"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    return [(100 + i, " ".join(word(lang) for _ in range(rng.choice([3, 20, 200]))), lang, "s")
            for i in range(900) for lang in [rng.choice(list(SYLLABLES))]]


def test_held_out_documents_get_their_language(spark, rows):
    docs = documents(spark, rows + ODD)
    model = language.train(documents(spark, rows))
    found = language.predict(docs, model)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    kept = found.filter(held_out(F.col("doc_id"))).join(docs.filter("lang in ('aa', 'bb', 'cc')").select("doc_id", "lang"), "doc_id").collect()
    assert len(kept) > 100 and np.mean([r.lang_pred == r.lang for r in kept]) > 0.97
    odd = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in odd.values())
    assert [odd[i].lang_pred for i in (2, 3, 5)] == ["und"] * 3 and odd[7].lang_pred in SYLLABLES


def test_texts_without_letters(spark, rows):
    odd = documents(spark, [(1, "123 -- 😀 ...", "en", None), (2, "٣", "en", None), (3, "é", "en", None)])
    found = {r.doc_id: r for r in language.predict(odd, language.train(documents(spark, rows[:200]))).collect()}
    assert [found[i].lang_pred == "und" for i in (1, 2, 3)] == [True, True, False] and found[1].score == 0


def test_without_a_model_or_documents(spark):
    assert language.train(documents(spark, [(1, "a", None, None)])) is None
    assert {r.lang_pred for r in language.predict(documents(spark), None).collect()} == {"und"}
    assert language.predict(documents(spark, []), None).count() == 0


def test_windows_cover_every_byte():
    texts = ["", "a" * 64, "b" * 65, "é" * 100, "x"]
    seen = [[b""] for _ in texts]
    for part, text in language.windows(pa.array(texts), 2):
        for w, t in zip(part, text):
            seen[t].append(w[: language.WINDOW].tobytes())
    assert [b"".join(s).rstrip(b"\0").decode() for s in seen] == texts


def test_tables_over_two_bytes_give_the_same_responses():
    rng = np.random.default_rng(1)
    net = language.Network(["a", "b"], [rng.normal(size=(k, 256, language.FILTERS)).astype(np.float32) for k in language.WIDTHS],
                           rng.normal(size=(language.FILTERS * 3, 2)), np.zeros(2))
    text = pa.array(["some text of one window"])
    (seen, _), = language.windows(text)
    pooled = np.hstack([np.maximum(r.max(1), 0) for r in net.responses(seen)])
    assert np.allclose(net.probabilities(text, net.pairs()), language.softmax(pooled @ net.out), atol=1e-4)
