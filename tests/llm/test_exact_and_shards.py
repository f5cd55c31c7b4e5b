import re
from collections import Counter, defaultdict

from starforge.llm.exact_dedup import exact_duplicates
from starforge.llm.sharding import interleave, write_shards
from tests.llm.rows import ODD, documents


def test_exact_duplicates_match_grouping_by_text(spark):
    rows = ODD + [(100 + i, "the same text", "en", "a") for i in range(300)] + [(50, "the  same\ntext", "en", "a")]
    got = exact_duplicates(documents(spark, rows), hot=2, tracked=64).collect()
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    want = sorted((doc, min(ids), len(ids), doc == min(ids)) for ids in groups.values() for doc in ids)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want


def test_exact_duplicates_without_rows_or_ids(spark):
    assert exact_duplicates(documents(spark, []), hot=2).count() == 0
    got = exact_duplicates(documents(spark, [(None, "a", "", ""), (9, "a", "", ""), (None, "b", "", "")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 9, False), (9, 9, True)]


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, "", "en", None if i % 10 == 0 else "big" if i % 3 else "small") for i in range(1003)]
    got = interleave(documents(spark, rows).select("doc_id", "source"), 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(1003))
    slots, mixed, whole = defaultdict(list), defaultdict(Counter), Counter(r[3] for r in rows)
    for r in got:
        slots[r.shard].append(r.slot)
        mixed[r.shard][r.source] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(abs(counts[s] - n / 8) <= 3 for counts in mixed.values() for s, n in whole.items())


def test_shards_of_odd_tables(spark, tmp_path):
    assert interleave(documents(spark, []).select("doc_id", "source"), 4).count() == 0
    assert interleave(documents(spark).select("doc_id", "source"), 24).select("shard", "slot").distinct().count() == len(ODD)
    docs = documents(spark, [(i, str(i), "en", "a") for i in range(50)])
    placed = interleave(docs.select("doc_id", "source"), 4)
    write_shards(docs, placed, str(tmp_path / "shards"), rows_per_file=5)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard, r.slot) for r in back.collect()} == {(r.doc_id, r.shard, r.slot) for r in placed.collect()}


def test_sources_of_one_row_reach_every_shard(spark):
    rows = [(i, "", "en", f"s{i}" if i < 1200 else "large") for i in range(6000)]
    placed = interleave(documents(spark, rows).selectExpr("doc_id", "source", "'x' AS shard", "0 AS slot"), 24)
    assert placed.columns == ["doc_id", "source", "shard", "slot"]
    small = Counter(r.shard for r in placed.filter("source != 'large'").collect())
    assert len(small) == 24 and min(small.values()) > 20
