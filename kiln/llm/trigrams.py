"""Boolean trigram queries from regular expressions.

A text can match a pattern only if it holds certain trigrams.  ``trigram_query`` reads
them off the parsed pattern as alternatives: a list of trigram sets, of which a matching
text holds at least one in full.  An empty set among them means that nothing is mandatory.
Trigrams are in lower case, so one index serves rules that do and don't mind case.
"""

from __future__ import annotations

import re
from itertools import product

#: A part of a pattern that stands for at most so many strings is spelled out.
SPELLED = 24

Query = set[frozenset[str]]
ANYTHING: Query = {frozenset()}


def _both(a: Query, b: Query) -> Query:
    return _simplest({x | y for x in a for y in b})


def _simplest(query: Query) -> Query:
    """Without alternatives that another one already covers."""
    return {x for x in query if not any(y < x for y in query)}


def _held(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings})


def _spell(op, arg) -> set[str] | None:
    """All strings a node stands for, or None if they are many or depend on the text around."""
    name = str(op)
    if name == "LITERAL":
        return {chr(arg)}
    if name == "IN":
        found: set[str] = set()
        for kind, value in arg:
            if str(kind) == "LITERAL":
                found.add(chr(value))
            elif str(kind) == "RANGE" and value[1] - value[0] < SPELLED:
                found |= {chr(c) for c in range(value[0], value[1] + 1)}
            else:
                return None
        return found if len(found) <= SPELLED else None
    if name == "SUBPATTERN":
        return _spell_all(arg[3])
    if name == "BRANCH":
        parts = [_spell_all(branch) for branch in arg[1]]
        return set().union(*parts) if all(p is not None for p in parts) else None
    if name in ("MAX_REPEAT", "MIN_REPEAT") and arg[1] <= 4:
        once = _spell_all(arg[2])
        if once is None or len(once) ** arg[1] > SPELLED:
            return None
        return {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(once, repeat=n)}
    return None


def _spell_all(nodes) -> set[str] | None:
    strings = {""}
    for op, arg in nodes:
        more = _spell(op, arg)
        if more is None or len(strings) * len(more) > SPELLED:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def _walk(nodes) -> Query:
    query, run = ANYTHING, {""}
    for op, arg in nodes:
        more = _spell(op, arg)
        if more is not None and len(run) * len(more) <= SPELLED:
            run = {a + b for a in run for b in more}
            continue
        query, run = _both(query, _held(run)), more or {""}
        if more is None and str(op) == "SUBPATTERN":
            query = _both(query, _walk(arg[3]))
        elif more is None and str(op) == "BRANCH":
            query = _both(query, _simplest(set().union(*(_walk(branch) for branch in arg[1]))))
        elif more is None and str(op) in ("MAX_REPEAT", "MIN_REPEAT") and arg[0] > 0:
            query = _both(query, _walk(arg[2]))
    return _both(query, _held(run))


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of mandatory trigrams, sorted; ``[]`` if a match needs none."""
    query = _walk(re._parser.parse(pattern))
    return [] if frozenset() in query else sorted(sorted(x) for x in query)
