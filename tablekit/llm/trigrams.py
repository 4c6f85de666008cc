"""Boolean trigram queries derived from regular expressions.

A query is a set of alternatives, each a set of trigrams in lower case that a
matching text must all contain. An alternative without trigrams means that any
text may match, so the rule has to read every text.
"""

from __future__ import annotations

import re
from itertools import product

Query = frozenset[frozenset[str]]

ANY: Query = frozenset([frozenset()])
MOST = 64  # literal strings kept apart before they are turned into trigrams


def _of_strings(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _simplest(alternatives: set[frozenset[str]]) -> Query:
    """Without the alternatives that ask for more than another one does."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: Query, b: Query) -> Query:
    return _simplest({x | y for x, y in product(a, b)})


def _literals(op: str, arg: object) -> set[str] | None:
    """The strings that one element can match, if it is a character or a class of few."""
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and len(arg) <= 8 and all(str(o) == "LITERAL" for o, _ in arg):
        return {chr(c).lower() for _, c in arg}
    return None


def _walk(elements) -> tuple[set[str] | None, Query]:
    """The strings that a sequence matches, where they are few, and its query."""
    strings, query, whole = {""}, ANY, True
    for op, arg in elements:
        op = str(op)
        exact, own = _literals(op, arg), ANY
        if op == "SUBPATTERN":
            exact, own = _walk(arg[3])
        elif op == "BRANCH":
            parts = [_walk(x) for x in arg[1]]
            exact = set().union(*(e for e, _ in parts)) if all(e is not None for e, _ in parts) else None
            own = _simplest(set().union(*(_of_strings(e) if e is not None else q for e, q in parts)))
        elif op in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = arg
            found, own = _walk(inner)
            exact = found | {""} if found is not None and (least, most) == (0, 1) else None
            own = ANY if least == 0 else _of_strings(found) if found is not None else own
        elif op == "AT":
            exact = {""}
        if exact is not None and len(strings) * len(exact) <= MOST:
            strings = {a + b for a, b in product(strings, exact)}
            continue
        query = _both(_both(query, _of_strings(strings)), own if exact is None else _of_strings(exact))
        strings, whole = {""}, False
    return (strings if whole else None), _both(query, _of_strings(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams that every text matched by ``pattern`` contains."""
    return _walk(re._parser.parse(pattern))[1]
