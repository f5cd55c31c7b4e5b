import random

import pyarrow as pa

from starforge.llm import decontaminate, words
from starforge.llm.decontaminate import WORD, contained_items, shingle_texts, without_items
from tests.llm.rows import ODD, documents


def test_word_hashes_tell_words_apart():
    texts = ["One two,two  ONE", "", "é1-two", "x" * 700_000 + " two one"]
    hashes, text = words.tokens(pa.array(texts))
    one, two = hashes[0], hashes[1]
    assert text.tolist() == [0] * 4 + [2] * 2 + [3] * 3 and one != two
    assert hashes[[2, 3, 5, 7, 8]].tolist() == [two, one, two, two, one]
    assert [x.tolist() for x in words.tokens(pa.array(["", ""]))] == [[], []]


def test_words_are_the_same_hashed_and_as_text():
    rng = random.Random(5)
    signs = "aZ9 .-é’“한ก๏ລမႠႭកᠠ漢字かカ。，豈ﬁ😀𠀀\u0800\u1100"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(500)]
    hashes, text = words.tokens(pa.array(texts), split=True)
    found = [w for t in texts for w in WORD.findall(t.encode().lower())]
    assert len(found) == len(hashes) and len(set(found)) == len(set(hashes.tolist())) == len(set(zip(found, hashes.tolist())))
    assert WORD.findall("漢字kana한국".encode()) == [x.encode() for x in ("漢", "字", "kana한국")]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Blue whale"), (2, "水的沸点是一百摄氏度"), (3, "น้ำเดือดที่ร้อยองศา"), (4, "?!"), (5, "東京")]
    rows = [(1, "a BLUE, whale sings", "", ""), (2, "我们知道水的沸点是一百摄氏度。", "", ""), (3, "ครับน้ำเดือดที่ร้อยองศาครับ", "", ""),
            (4, "blue whales ?! and a whale, blue", "", ""), (5, "私は東京に住む", "", ""), (6, "東の京", "", "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(documents(spark, rows), benchmark).collect()} == {(1, 1), (2, 2), (3, 3), (5, 5)}
    assert {r.doc_id for r in without_items(documents(spark, rows), benchmark).collect()} == {4, 6}


def test_contained_items_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 3000)
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice("xyz") + rng.choice("0123") for _ in range(n))
    items = [(i, prose(rng.randint(3, 70))) for i in range(60)] + [(60, None), (61, ""), (7, "a b c d")]
    rows = list(ODD)
    for i in range(150):
        part = items[rng.randrange(60)][1].split()
        part = part[rng.randrange(1 + len(part) // 4):]
        rows.append((100 + i, f"{prose(rng.randint(0, 900))} {' '.join(part).upper()}. {prose(30)}", "en", "a"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.matched, r.shingles) for r in contained_items(documents(spark, rows), benchmark).collect()}
    want = set()
    for item, text in items:
        size = min(5, len(WORD.findall((text or "").encode())))
        parts = set(shingle_texts(text, size)) if size else set()
        for doc, body, *_ in rows:
            found = len(parts & set(shingle_texts(body or "", size)))
            if parts and found >= 0.8 * len(parts):
                want.add((doc, item, found, len(parts)))
    assert got == want and len(want) > 50
    kept = without_items(documents(spark, rows), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in rows if r[0] not in {w[0] for w in want})
    assert "kept" in kept.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(documents(spark), none).count() == 0
    assert without_items(documents(spark), none).count() == len(ODD)
    some = spark.createDataFrame([(1, "plain words of a small text")], "item_id long, text string")
    assert {r.doc_id for r in contained_items(documents(spark), some).collect()} == {1, 4}
    assert contained_items(documents(spark, []), some).count() == 0
