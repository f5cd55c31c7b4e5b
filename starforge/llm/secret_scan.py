"""Secrets in documents, found through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query over trigrams that every
match must contain: an OR of ANDs. The index holds, for the trigrams of all
queries, the documents they occur in. Intersecting these postings gives a
rule's candidates, and only candidates are searched with the expression. A rule
that demands no trigram, such as one for long hexadecimal numbers, searches
every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import broadcast_if_small, cut, text_or_empty

#: An OR of ANDs of trigrams; one empty AND is always true.
Query = frozenset[frozenset[str]]
ALWAYS: Query = frozenset([frozenset()])
MOST = 64
STRETCH = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``value_group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def simplify(query) -> Query:
    """Drop ANDs that another AND implies."""
    return frozenset(a for a in query if not any(b < a for b in query))


def trigrams(strings: set[str]) -> Query:
    return simplify({frozenset(s[i: i + 3] for i in range(len(s) - 2)) for s in strings})


def both(a: Query, b: Query) -> Query:
    """What two parts of one match demand together; the weaker demand goes if there would be too many ANDs."""
    if len(a) * len(b) > MOST:
        return min(a, b, key=lambda q: (q == ALWAYS, len(q)))
    return simplify({x | y for x, y in product(a, b)})


def demands(parsed) -> tuple[set[str] | None, Query]:
    """All strings that an expression matches, if they are few, and its trigram query."""
    run, query = {""}, ALWAYS
    exact = True
    for op, arg in parsed:
        name, strings, inner = str(op), None, ALWAYS
        if name == "LITERAL":
            strings = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            strings = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            strings, inner = demands(arg[-1])
        elif name == "BRANCH":
            parts = [demands(branch) for branch in arg[1]]
            strings = set().union(*(s for s, _ in parts)) if all(s is not None for s, _ in parts) else None
            inner = simplify({a for _, q in parts for a in q})
        elif name == "AT":
            strings = {""}
        elif name.endswith("REPEAT"):
            least, most, body = arg
            strings, inner = demands(body)
            if least == 0:
                strings, inner = (strings | {""} if strings is not None and most == 1 else None), ALWAYS
            elif (least, most) != (1, 1):
                strings = None
        joined = {a + b for a, b in product(run, strings)} if strings is not None and len(run) * len(strings) <= MOST else None
        if joined is None:
            query, run, exact = both(both(query, trigrams(run)), inner), {""}, False
        else:
            run = joined
    return (run, trigrams(run)) if exact else (None, both(query, trigrams(run)))


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that a text must hold for ``pattern`` to match in it."""
    return demands(re._parser.parse(pattern))[1]


def postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, id) for each trigram of ``vocabulary`` that a text holds."""
    folded = docs.select(F.col(id_col).alias("id"), F.lower(text_or_empty(text_col)).alias("low"))
    held = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in vocabulary])
    return folded.select("id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect postings: the ids for which a query holds, with the kinds to look for."""
    def holds(query: Query) -> Column:
        ands = [reduce(Column.__and__, [F.array_contains("trigrams", t) for t in sorted(a)]) for a in sorted(query, key=sorted)]
        return reduce(Column.__or__, ands)

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    sets = index.groupBy("id").agg(F.collect_set("trigram").alias("trigrams"))  # no more than the vocabulary
    return sets.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans_of(rule: Rule, order: int, text: Column) -> Column:
    """The rule's matches in ``text`` as (start, order, end, kind), in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value_group))
    matches = values if rule.value_group == 0 else F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(F.coalesce(part["match"], F.lit("")))
        fits = F.length(part["value"]) >= max(rule.min_length, 1)
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span(start, end)))).otherwise(done["spans"]).alias("spans"))

    def stretch(done: Column, some: Column) -> Column:
        inner = F.aggregate(some, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return bound(inner, lambda x: F.struct(x["at"].alias("at"), F.concat(done["spans"], F.array(x["spans"])).alias("spans")))

    # Appending copies an array, so spans are gathered by stretches: a list of checksums has very many.
    stretches = bound(parts, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / STRETCH).cast("int")), lambda i: F.slice(p, i * STRETCH + 1, STRETCH)))
    found = F.flatten(F.aggregate(stretches, F.struct(F.lit(0).alias("at"), F.array(none).alias("spans")), stretch)["spans"])
    return F.when(F.rlike(text, pattern), found).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, order, end, kind).

    Spans are sorted by start, then by the order of the rules; those of one
    kind do not overlap. Null text counts as empty. Rows that share an id, or
    have none, are each searched in their own text.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query != ALWAYS}
    vocabulary = sorted({t for query in indexed.values() for a in query for t in a})
    rows = docs.select(F.col(id_col).alias("doc"), text_or_empty(text_col).alias("text"))
    if indexed:
        found = cut(candidates(postings(docs, id_col, text_col, vocabulary), indexed))
        rows = rows.join(broadcast_if_small(found), F.col("doc").eqNullSafe(F.col("id")), "left")
    for order, rule in enumerate(rules):
        spans = spans_of(rule, order, F.col("text"))
        if rule.kind in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        rows = rows.withColumn(f"spans{order}", spans)
    every = F.concat(*[F.coalesce(f"spans{i}", F.array()) for i in range(len(rules))])
    return rows.select(F.col("doc").alias(id_col), F.array_sort(every).alias("spans"))
