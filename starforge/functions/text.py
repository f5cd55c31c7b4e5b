"""Column expressions for name cleansing.

All helpers return native Spark ``Column`` expressions, so they run inside the
JVM with whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and decimal digits, or a maximal run of
# anything else.
_RUNS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"

# Characters that Python's str.strip() treats as white space.
PY_WHITESPACE = (
    "\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text whose characters all lie in Latin-1 and Latin Extended-A/B, minus the few
# letters whose case mappings change length (U+00DF, U+0130, U+0149, U+01F0)
# or whose title case differs from upper case (U+01C4-U+01CC, U+01F1-U+01F3).
_CASE_SAFE = r"^[\x{0}-\x{24F}&&[^\x{DF}\x{130}\x{149}\x{1C4}-\x{1CC}\x{1F0}-\x{1F3}]]*$"
# Private-use marker put before an inserted space; it never occurs in case-safe text.
_MARK = "\uE000"


def title_case(c) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest; every other character is kept as it is.

    ``d'amico-neri`` becomes ``D'Amico-Neri``, unlike ``initcap``, which only
    starts words after a space. For case-safe text the result is computed by
    inserting a marked space after every other separator, applying
    ``initcap`` and removing the marks, which stays inside generated code;
    other text splits into runs and cases each one.
    """
    value = _col(c)
    marked = F.regexp_replace(value, r"([^\p{L}\p{Nd} ])", "$1" + _MARK + " ")
    fast = F.regexp_replace(F.initcap(marked), _MARK + " ", "")
    return F.when(value.rlike(_CASE_SAFE), fast).otherwise(title_case_runs(value))


def title_case_runs(c) -> Column:
    """Title case by splitting into runs (any text; slower, uses a lambda)."""
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^[\p{L}\p{Nd}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.btrim(_col(c), F.lit(" "))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    ws = PY_WHITESPACE
    return F.regexp_replace(_col(c), f"^[{ws}]+|[{ws}]+$", "")


def is_blank(c) -> Column:
    """True when the value is NULL or empty after removing spaces."""
    return _col(c).isNull() | (trim_spaces(c) == "")


def strip_tokens(c, tokens: Sequence[str], ignore_case: bool = True) -> Column:
    """Delete every occurrence of any token, anywhere in the value, then trim spaces.

    Tokens are tried longest first at each position, so ``dott.ssa`` is removed
    whole instead of leaving ``ssa`` behind after ``dott.``.
    """
    ordered = sorted(tokens, key=lambda t: (-len(t), t))
    pattern = "|".join(re.escape(t) for t in ordered)
    if ignore_case:
        pattern = "(?iu)(?:" + pattern + ")"
    return trim_spaces(F.regexp_replace(_col(c), pattern, ""))


def strip_prefix(c, prefixes: Sequence[str], ignore_case: bool = True) -> Column:
    """Remove the first prefix of the list that starts the value, once, then trim spaces.

    Prefixes are tried in list order; titles elsewhere in the value stay.
    """
    value = _col(c)
    probe = F.lower(value) if ignore_case else value
    expr = None
    for p in prefixes:
        test = F.startswith(probe, F.lit(p.lower() if ignore_case else p))
        cut = F.substring(value, len(p) + 1, 1 << 30)
        expr = F.when(test, cut) if expr is None else expr.when(test, cut)
    stripped = value if expr is None else expr.otherwise(value)
    return trim_spaces(stripped)


def ends_with_any(c, suffix: str, ignore_case: bool = True) -> Column:
    value = _col(c)
    probe = F.lower(value) if ignore_case else value
    return F.endswith(probe, F.lit(suffix.lower() if ignore_case else suffix))


def drop_last_chars(c, n: int) -> Column:
    """The value without its last ``n`` characters."""
    value = _col(c)
    return F.substring(value, F.lit(1), F.greatest(F.length(value) - F.lit(n), F.lit(0)))
