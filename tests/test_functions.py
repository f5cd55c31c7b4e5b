"""Column expressions on small invented inputs, including odd values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import amounts, dates, text
from starforge.operators.cleansing import PREFIX_ORDER, TITLES


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def py_title_case(s):
    out, i = [], 0
    while i < len(s):
        j = i
        alnum = s[i].isalpha() or s[i].isdecimal()
        while j < len(s) and (s[j].isalpha() or s[j].isdecimal()) == alnum:
            j += 1
        run = s[i:j]
        out.append(run[0].upper() + run[1:].lower() if alnum else run)
        i = j
    return "".join(out)


def test_title_case_examples(spark):
    values = ["d'amico-neri", "ÒSCAR", "dott.ssa eva", "  two  spaces ", "tab\tand\xa0nbsp", "", None,
              "l'ufficio’s", "x2y 3z", "ǆungla", "straße", "İstanbul", "ελληνικά λέξη"]
    got = _one(spark, text.title_case, values)
    assert got[:10] == ["D'Amico-Neri", "Òscar", "Dott.Ssa Eva", "  Two  Spaces ", "Tab\tAnd\xa0Nbsp", "", None,
                        "L'Ufficio’S", "X2y 3z", "ǄUngla"[0] + "ungla"]
    assert got[12] == "Ελληνικά Λέξη"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="aàÀbBß-' .\t\xa0zZ9ǆİ’Ωωé", max_size=12), min_size=1, max_size=20))
def test_fast_and_run_title_case_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(text.title_case(F.col("v")).alias("a"), text.title_case_runs(F.col("v")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]


def test_strip_tokens_longest_first_and_unanchored(spark):
    values = ["Dott.Ssa Eva Prova", "Ugo Testing.", "Il Direttore Del Settore Dott.Ada Neri", "avv,Lia", "Dr. Ivo"]
    got = _one(spark, lambda c: text.strip_tokens(c, TITLES), values)
    assert got == ["Eva Prova", "Ugo Test", "Ada Neri", "Lia", "Ivo"]


def test_strip_prefix_once_in_order(spark):
    values = ["Ing. Eva Prova", "Dott.Ssa Ing. Ada", "Ugo Testing.", "dr.ssa Lia"]
    assert _one(spark, lambda c: text.strip_prefix(c, PREFIX_ORDER), values) == [
        "Eva Prova", "Ing. Ada", "Ugo Testing.", "Lia"]
    assert _one(spark, lambda c: text.strip_prefix(c, PREFIX_ORDER, ignore_case=False), values)[0] == "Ing. Eva Prova"


def test_trim_spaces_keeps_tabs(spark):
    assert _one(spark, text.trim_spaces, ["  a \t", "\xa0b ", None]) == ["a \t", "\xa0b", None]


def test_amounts_round_half_up(spark):
    got = _one(spark, amounts.to_amount, ["1234.56", "12.345", "-12.345", "0.005", "7", None])
    assert got == [decimal.Decimal(x) if x else None for x in ["1234.56", "12.35", "-12.35", "0.01", "7.00", None]]


@pytest.mark.parametrize("bad", ["1.234,56", "", " 12", "1e3", "+5"])
def test_malformed_amount_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        _one(spark, amounts.to_amount, [bad])


def test_negative_text(spark):
    values = ["-0.00", "-0.001", "-12", "0", "-0", "-00.10"]
    assert _one(spark, amounts.is_negative_text, values) == [False, True, True, False, False, True]


def test_calendar_names(spark):
    got = spark.createDataFrame([(dt.date(2021, 3, 1),), (dt.date(2024, 12, 29),)], "d date").select(
        dates.date_key("d"), dates.month_name("d"), dates.quarter_label("d"), dates.day_name("d")).collect()
    assert [tuple(r) for r in got] == [(20210301, "marzo", "q1", "lunedì"), (20241229, "dicembre", "q4", "domenica")]


def test_duration(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 1), dt.date(2021, 3, 1)), (dt.date(2021, 3, 10), dt.date(2021, 3, 1)),
                                (None, dt.date(2021, 3, 1)), (dt.date(2020, 1, 1), dt.date(2021, 1, 1))], "s date, e date")
    assert [r[0] for r in df.select(dates.duration_days("s", "e")).collect()] == [0, None, None, 366]
