"""Convert a regular expression into a query for the trigrams a matching text must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed
with Python's regex parser, so they must use syntax common to Python and Java.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

# A subpattern with more expansions than this is treated as unknown text. This is safe because it
# only makes the query match more candidates.
_MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class AllOf:
    """Logical AND of terms, each a trigram or a nested query."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of terms."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
# The query for a pattern with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query on lowercase ASCII trigrams that every text matching ``pattern`` satisfies."""
    return _sequence_query(parser.parse(pattern))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _sequence_query(elements: Iterable[tuple]) -> Query:
    """Expand runs of adjacent elements up to the expansion limit, and AND their queries."""
    required, run = [], {""}
    for element in elements:
        expansions = _expand_element(*element)
        if expansions is None:
            required += [_contains_any_query(run), _inner_query(*element)]
            run = {""}
        elif extended_run := _concat_expansions(run, expansions):
            run = extended_run
        else:
            required.append(_contains_any_query(run))
            run = expansions
    return _all_of([*required, _contains_any_query(run)])


def _inner_query(opcode, operand) -> Query:
    """Build the query for an element that cannot be expanded into literal strings."""
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, operand[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[0] > 0:
        return _sequence_query(list(operand[2]) * min(operand[0], 3))
    return MATCH_ALL


def _expand_element(opcode, operand) -> set[str] | None:
    """Return all lowercased strings an element can match, or None if too many or non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if chr(operand).isascii() else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.IN:
        return _union_expansions([_expand_element(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in operand[1]])
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and operand[1] <= _MAX_EXPANSIONS
    ):
        min_count, max_count, body = operand
        return _union_expansions(
            [_expand_sequence(list(body) * n) for n in range(min_count, max_count + 1)]
        )
    return None


def _expand_sequence(elements: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for element in elements:
        element_expansions = _expand_element(*element)
        expansions = element_expansions and _concat_expansions(
            expansions, element_expansions
        )
        if expansions is None:
            return None
    return expansions


def _concat_expansions(prefixes: set[str], suffixes: set[str]) -> set[str] | None:
    return _union_expansions(
        [{prefix + suffix for suffix in suffixes} for prefix in prefixes]
    )


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None


def _contains_any_query(texts: set[str]) -> Query:
    """Build a query for any of ``texts``, dropping redundant strings that contain another."""
    minimal = [
        text for text in texts if not any(other in text for other in texts - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _all_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
