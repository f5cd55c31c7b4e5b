"""Check characters of Italian tax codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"
#: A digit's share of a Luhn sum where it counts double: twice the digit, less 9 from 10 on.
DOUBLED = "0246813579"
#: What a character in an odd place of a personal code counts, by its value (0-9, or A=0 to Z=25).
ODD_PLACES = (1, 0, 5, 7, 9, 13, 15, 17, 19, 21, 2, 4, 18, 20, 11, 3, 6, 8, 12, 14, 16, 10, 22, 25, 24, 23)


def _value(character: Column) -> Column:
    code = F.ascii(character)
    return F.when(code >= ord("A"), code - ord("A")).otherwise(code - ord("0"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def has_valid_check(tax_code: Column) -> Column:
    """Whether a code of a firm (11 digits) or a person (16 characters) ends in the right check character.

    Case and outer spaces don't matter. Text of any other form is invalid; null stays null.
    """
    code = F.btrim(tax_code, F.lit(" "))
    firm, person = F.rlike(code, F.lit(r"\A[0-9]{11}\z")), F.rlike(code, F.lit(r"\A[0-9A-Za-z]{15}[A-Za-z]\z"))
    at = lambda text, place: F.substring(text, place, F.lit(1))
    luhn = _sum(F.transform(F.sequence(F.lit(1), F.lit(11)), lambda i: F.when(
        i % 2 == 1, at(code, i)).otherwise(at(F.translate(code, DIGITS, DOUBLED), i)).cast("int")))
    odd = F.array(*map(F.lit, ODD_PLACES))
    letters = _sum(F.transform(F.sequence(F.lit(1), F.lit(15)), lambda i: F.when(
        i % 2 == 1, F.get(odd, _value(at(F.upper(code), i)))).otherwise(_value(at(F.upper(code), i)))))
    return F.when(firm, luhn % 10 == 0).when(person, letters % 26 == _value(at(F.upper(code), F.lit(16)))).when(
        code.isNotNull(), False)
