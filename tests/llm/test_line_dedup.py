import random
import re

import pytest

from starforge.llm.line_dedup import without_repeated_lines
from tests.llm.rows import ODD, documents


def brute(rows, least):
    """Delete every line of every run of at least ``least`` words that stood earlier, comparing all pairs of lines."""
    lines = [(doc, at, line.strip(" \t\r\x0b\x0c")) for doc, text, *_ in sorted(rows, key=lambda r: r[0]) for at, line in enumerate((text or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", x[2])) for x in lines]
    gone = {}
    for j in range(len(lines)):
        for i in range(j):
            n = 0
            while j + n < len(lines) and lines[i + n][2] == lines[j + n][2] and lines[i + n][0] == lines[i][0] and lines[j + n][0] == lines[j][0]:
                n += 1
            if sum(words[j: j + n]) >= least:
                for x in lines[j: j + n]:
                    gone.setdefault(x[0], set()).add(x[1])
    return {doc: text if doc not in gone else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone[doc]) for doc, text, *_ in rows}


@pytest.mark.parametrize("least", [4, 7, 12])
def test_removed_lines_match_comparing_all_runs(spark, least):
    rng = random.Random(least)
    runs = [[" ".join(rng.choice("abcdef") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 6))] for _ in range(12)]
    rows = [r for r in ODD if r[0] != 5]
    for i in range(40):
        lines = [line for _ in range(rng.randint(0, 4)) for line in [*rng.choice(runs), rng.choice(["", "  ", f"own {i}\r"])]]
        rows.append((20 + i, "\n".join(lines), "en", "a"))
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, rows), min_words=least).collect()}
    assert got == brute(rows, least)


def test_copies_short_lines_and_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = ODD + [(30, f"top\n{passage}\nend", "", ""), (31, f"{passage}", "", ""), (32, f"a\n\n {passage} \nb", "", ""), (33, "All rights reserved.", "", ""),
                  (34, "All rights reserved.", "", ""), (None, passage, "", ""), (None, passage, "", "")]
    out = without_repeated_lines(documents(spark, rows))
    got = {(r.doc_id, r.text, r.lines_removed) for r in out.collect()}
    assert {(None, passage, 0), (30, "top\nend", 1), (31, "", 1), (32, "a\n\nb", 1), (33, rows[-4][1], 0), (34, rows[-4][1], 0), (2, None, 0)} <= got
    assert out.count() == len(rows) and out.columns[:5] == ["doc_id", "text", "lang", "source", "kept"]
    assert without_repeated_lines(documents(spark, [])).count() == 0
