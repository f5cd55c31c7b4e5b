"""Reviews of contractors and amounts, the report book and the study guide."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starforge.functions.tax_codes import ODD_PLACES, has_valid_check
from starforge.operators.mart import Mart
from starforge.plans import contractors, load, reports
from starforge.plans.duckdb_sql import A, STAGED
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _sorted(rows):
    return sorted(rows, key=lambda r: [(v is None, "" if v is None else v) for v in r if not isinstance(v, float)])


def _staged_contractors(folder):
    return duckdb_rows(folder, f"WITH {STAGED} SELECT contractor, vat_number, tax_code, amount FROM staged "
                               f"WHERE source_system = {A} AND contractor IS NOT NULL")[1]


def test_entities_match_merging_names_one_by_one(spark, folder):
    rows = _staged_contractors(folder)
    group = {name: {name} for name, *_ in rows}
    holder = {}
    for name, *codes, _ in rows:
        for code in {c.strip(" ").upper() for c in codes if c and c.strip(" ")}:
            other = group[holder.setdefault(code, name)]
            if other is not group[name]:
                other |= group[name]
                for member in list(group[name]):
                    group[member] = other
    totals = defaultdict(lambda: [0, 0])
    for name, _, _, amount in rows:
        totals[min(group[name])][0] += 1
        totals[min(group[name])][1] += amount
    expected = {name: (min(g), len(g), *totals[min(g)]) for name, g in group.items()}
    got = contractors.contractor_entities(spark, folder).collect()
    assert {r["contractor"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def _valid(code: str) -> bool:
    """The check-character rules, digit by digit."""
    code = code.strip(" ")
    if not code.isascii() or not code.isalnum():
        return False
    if len(code) == 11 and code.isdigit():
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(code)]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    if len(code) == 16 and code[15].isalpha():
        values = [int(c) if c.isdigit() else ord(c) - 65 for c in code.upper()]
        return sum(v if i % 2 else ODD_PLACES[v] for i, v in enumerate(values[:15])) % 26 == values[15]
    return False


def test_tax_codes(spark, folder):
    count = defaultdict(lambda: defaultdict(int))
    for name, _, code, _ in _staged_contractors(folder):
        if code is not None:
            count[name][code] += 1
    expected = {}
    for name, codes in count.items():
        best = max((_valid(c), n, c) for c, n in codes.items())[2]
        expected |= {(name, c): (n, _valid(c), c == max(codes), c == best) for c, n in codes.items()}
    got = contractors.tax_code_check(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_check_characters(spark):
    # Codes made up for the test; the first is the well-known sample of a personal code.
    codes = ["RSSMRA85T10A562S", " rssmra85t10a562s ", "RSSMRA85T10A562T", "12345678903", "12345678904", "1234567890", "", "RſSMRA85T10A562S",
             "12345678903\n", None]
    table = spark.createDataFrame(list(enumerate(codes)), "i int, c string")
    rows = table.select("i", has_valid_check(F.col("c")).alias("v")).orderBy("i").collect()
    assert [r["v"] for r in rows] == [True, True, False, True, False, False, False, False, False, None]


def test_report_book_agrees_with_reports_from_the_feeds(spark, folder):
    book = {r["report"]: r for r in reports.mart_report_book(spark, folder).collect()}
    assert list(book) == [r.__name__ for r in reports.MANAGEMENT_REPORTS]
    assert len({r["assignments"] for r in book.values()}) == 1
    assert len({r["amount"] for r in book.values() if r["report"] != "duration_by_class"}) == 1
    assert book["duration_by_class"]["amount"] is None
    assert book["act_totals"]["row_count"] == reports.act_totals(spark, folder).count()


def test_reports_read_the_published_mart(spark, sf0001, tmp_path):
    assert load.published_mart(spark, str(tmp_path)) is None
    load.run_load(spark, sf0001, str(tmp_path))
    mart = load.published_mart(spark, str(tmp_path))
    assert isinstance(mart, Mart)
    for report in reports.MANAGEMENT_REPORTS:
        from_mart = report(spark, "no such folder", mart)
        assert sorted(map(str, from_mart.collect())) == sorted(map(str, report(spark, sf0001).collect()))


def test_versions_begin_where_a_value_changes(spark):
    """Invented contractors: a smaller value changes nothing, a first one does, and a delivery may bring nothing new."""
    rows = [(1, "Ada", 0, None, None, 1), (2, "Ada", 3, "2", None, 2), (3, "Ada", 3, "1", None, 4), (4, "Ada", 5, "1", None, 8), (5, "Ada", 7, None, "x", 16),
            (6, "ada", 5, "9", "y", 32)]
    staged = spark.createDataFrame(rows, "id long, contractor string, batch int, vat_number string, tax_code string, amount int").withColumns(
        {"amount": F.col("amount").cast("decimal(18,2)"), **{c: F.lit(None).cast("date") for c in ("start_date", "end_date")}})
    got = {tuple(r) for r in contractors.version_history(staged, "batch").collect()}
    assert got == {("Ada", 0, 3, None, None, 1, 1), ("Ada", 3, 7, "2", None, 3, 14), ("Ada", 7, None, "2", "x", 1, 16), ("ada", 5, None, "9", "y", 1, 32)}
