"""Calendar expressions: date keys, Italian month and weekday names, quarters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Italian month names, January to December.
MONTHS_IT = ["gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno",
             "luglio", "agosto", "settembre", "ottobre", "novembre", "dicembre"]

# Lower-case Italian weekday names, Monday to Sunday.
WEEKDAYS_IT = ["lunedì", "martedì", "mercoledì", "giovedì", "venerdì", "sabato", "domenica"]

LOCALES = {"it": (MONTHS_IT, WEEKDAYS_IT)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c, default: int | None = None) -> Column:
    """``year*10000 + month*100 + day`` as int; ``default`` replaces NULL dates."""
    d = _col(c)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return key if default is None else F.coalesce(key, F.lit(default).cast("int"))


def month_name(c, locale: str = "it") -> Column:
    months = LOCALES[locale][0]
    return F.element_at(F.array(*[F.lit(m) for m in months]), F.month(_col(c)))


def day_name(c, locale: str = "it") -> Column:
    days = LOCALES[locale][1]
    return F.element_at(F.array(*[F.lit(d) for d in days]), F.weekday(_col(c)) + 1)


def quarter_label(c) -> Column:
    return F.concat(F.lit("q"), F.quarter(_col(c)).cast("string"))


def duration_days(start, end) -> Column:
    """Days from start to end; NULL when a date is missing or the end is earlier."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.datediff(e, s)).cast("int")


def key_to_date(c) -> Column:
    """Inverse of :func:`date_key` for positive keys."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")
