"""Boolean trigram queries from regular expressions.

``trigram_query(pattern)`` gives what any match must contain: a conjunction of
clauses, each a set of conjunctions of trigrams of which one must hold.
Trigrams are lower case, for an index over lower-cased text.  An empty query
means that a match need not hold any trigram, so every text is a candidate.

The query is derived from the pattern's syntax tree: strings that a part can
match are multiplied out while they are few, and a part that can match too
much ends the string before it.
"""

from __future__ import annotations

import re._parser as syntax
from itertools import product

#: Alternatives of a part beyond which it counts as "anything".
MAX_STRINGS = 64

#: Trigrams asked of one string.
MAX_TRIGRAMS = 4

Clause = frozenset[frozenset[str]]


def _trigrams(string: str) -> frozenset[str]:
    """Up to ``MAX_TRIGRAMS`` of a string's trigrams, spread over it; fewer only admit more candidates."""
    starts = range(len(string) - 2)
    step = max(1, -(-len(starts) // MAX_TRIGRAMS))
    return frozenset(string[i:i + 3] for i in starts[::step])


def _characters(items: list) -> set[str] | None:
    """What a character class matches, if that is little."""
    found: set[str] = set()
    for kind, value in items:
        if kind is syntax.LITERAL:
            found.add(chr(value).lower())
        elif kind is syntax.RANGE and value[1] - value[0] < 8:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found


def _strings(node: tuple) -> set[str] | None:
    """All strings that one part matches, lower case, or None if they are many."""
    kind, value = node
    if kind is syntax.LITERAL:
        return {chr(value).lower()}
    if kind is syntax.IN:
        return _characters(value)
    if kind is syntax.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is syntax.BRANCH:
        each = [_sequence_strings(option) for option in value[1]]
        return None if None in each else set().union(*each)
    if kind is syntax.AT:
        return {""}
    if kind is syntax.MAX_REPEAT and value[1] <= 4:
        once = _sequence_strings(value[2])
        if once is not None and len(once) ** value[1] <= MAX_STRINGS:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses of ``pattern``; all must hold in a text that it matches."""
    clauses: list[Clause] = []

    def close(strings: set[str]) -> None:
        options = frozenset(_trigrams(s) for s in strings)
        if frozenset() not in options:
            clauses.append(options)

    held = {""}
    for node in syntax.parse(pattern):
        more = _strings(node)
        if more is not None and len(held) * len(more) <= MAX_STRINGS:
            held = {a + b for a in held for b in more}
        else:
            close(held)
            held = more if more is not None else {""}
    close(held)
    return clauses
