"""Text and JSON jobs against plain-Python versions written from their rules."""

from __future__ import annotations

import os

import pytest
from starforge.operators.components import connected_components
from starforge.operators.similarity import near_duplicates


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


# Replies made up for the test: text, explanation, exercises, documentation.
FREE_TEXT = [
    ("It adds.\n\nExercises:\n- one\n * two *\n\nDocumentation\nA guide", "It adds.", ["one", "two"], ["A guide"]),
    ("  2. Try\r\n-- x\r3. Read\r\n\t\r\nhttp://a.example - ", "", ["x"], ["http://a.example"]),
    ("first\nSUGGESTED EXERCISES\na\nexercises again\nb\nexercises\n", "first", ["b"], []),
    ("Documentation\nd\n2.\ne\n3.\nf\ng", "", ["e"], ["f", "g"]),
    ("1. one\n\n two \n", "1. one\n\n two", [], []),
    (" \n\t\n", "", [], []),
    ("exercises\n---\n", "", [""], []),
]


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "c"), ("f", "g")], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}
    names = spark.range(150).selectExpr("lpad(id * 61 % 150, 3, '0') AS node", "lpad((id + 1) * 61 % 150, 3, '0') AS next")
    links = names.filter("next != '000'").selectExpr("node AS a", "next AS b")
    assert {r["component"] for r in connected_components(names, links).collect()} == {"000"}
