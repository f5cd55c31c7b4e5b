"""Labels, texts and insults are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import quality, toxicity
from starforge.llm.labelled import held_out, labelled_sample
from tests.llm.rows import ODD, documents

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ba", "do", "ki", "lu", "ne", "ro"]) for _ in range(rng.randint(1, 3)))
    rows, labels = [], []
    for i in range(900):
        text = [word() for _ in range(rng.randint(5, 120))]
        junk, toxic = i % 4 == 0, i % 5 == 1
        if junk:
            text = [w + "%%" for w in text] if i % 8 else [w for w in text[:9] for _ in range(12)]
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["m0r0n", "іdiot", "STUPID!", "zukk" + word()]))
        rows.append((100 + i, " ".join(text), "en", "a"))
        labels.append((100 + i, int(not junk), int(toxic)))
    return documents(spark, rows + ODD), spark.createDataFrame(labels + [(1, None, None)], LABELS)


def accuracy(scores, labels, name):
    tested = scores.filter(held_out(F.col("doc_id"))).join(labels, "doc_id").filter(F.col(name).isNotNull()).collect()
    assert len(tested) > 100
    return np.mean([(r.score >= 0.5) == r[name] for r in tested])


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    model = quality.train(docs, labels)
    scores = quality.score(docs, model)
    assert accuracy(scores, labels, "quality") > 0.95
    assert scores.count() == docs.count() and scores.filter("score between 0 and 1").count() == docs.count()
    kept = quality.at_least(docs, model, 0.5)
    assert kept.columns == docs.columns and kept.count() == scores.filter("score >= 0.5").count()


def test_toxicity_of_held_out_documents(corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels)
    assert any(term.startswith("zukk") for term, _ in model.terms)
    scores = toxicity.score(docs, model)
    assert accuracy(scores, labels, "toxic") > 0.97 and scores.count() == docs.count()


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], LABELS)
    for part in (quality, toxicity):
        assert part.score(documents(spark), part.train(documents(spark), none)).count() == len(ODD)
        assert part.score(documents(spark, []), part.train(documents(spark, []), none)).count() == 0


def test_lexicon_folds_letters_and_skips_harmless_phrases():
    model = toxicity.Model(tuple((toxicity.fold(w) + " ", 4.0) for w in toxicity.INSULTS))
    hit = lambda text: model.features(text)[1] > 0
    assert all(map(hit, ["an 1d10t.", "Ѕtupіd", "so ＳＴＵＰＩＤ", "c1own\nfish and clown"]))
    assert not any(map(hit, ["", "a trash can", "clown fish", "stupidity", "mytrash"]))
    assert model.features("trash " * 3)[0] > model.features("trash " * 3 + "word " * 500)[0]


def test_pooling_does_not_depend_on_stretches(monkeypatch):
    table = np.random.default_rng(0).normal(size=(1 << quality.ROW_BITS, quality.WIDTH)).astype(np.float32)
    texts = pa.array(["a b c d e f g", "", "a a a b", "x", "p q r s t u v w"])
    whole = quality.pooled(texts, table)
    monkeypatch.setattr(quality, "STRETCH", 3)
    assert np.allclose(whole, quality.pooled(texts, table), atol=1e-5) and not whole[1].any()


def test_sample_is_bounded_and_leaves_out_held_out_rows(spark, corpus):
    docs, labels = corpus
    assert labelled_sample(docs, labels, "toxic", 50).count() == 50
    assert labelled_sample(docs, labels.filter(held_out(F.col("doc_id"))), "toxic", 50).count() == 0
