"""Exact decimal amounts parsed from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# An optional minus sign, digits, and optionally a point followed by digits; no line break after them.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(c) -> Column:
    return _col(c).rlike(AMOUNT_PATTERN)


def to_amount(c, precision: int = 18, scale: int = 2, strict: bool = True) -> Column:
    """Cast amount text to ``decimal(precision, scale)``, rounding half up.

    With ``strict`` a non-NULL text that is not a plain decimal number (spaces,
    exponents, a plus sign, a comma) fails the job, so a malformed feed can
    never load silently.
    """
    value = _col(c)
    target = DecimalType(precision, scale)
    cast = value.cast(target)
    if not strict:
        return F.when(is_well_formed(value), cast)
    return F.when(value.isNull(), F.lit(None).cast(target)).when(is_well_formed(value), cast).otherwise(
        F.raise_error(F.concat(F.lit("malformed amount: "), value)).cast(target))


def decimals(c) -> Column:
    """Number of digits after the point of a well-formed amount text."""
    value = _col(c)
    return F.when(F.instr(value, ".") > 0, F.length(value) - F.instr(value, ".")).otherwise(F.lit(0))


def is_negative_text(c) -> Column:
    """True for a well-formed amount text whose value is below zero."""
    return _col(c).rlike(r"^-0*([1-9]|0*\.0*[1-9])")
