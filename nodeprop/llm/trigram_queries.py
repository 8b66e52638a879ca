"""Convert a regex to a Boolean trigram query that every matching text satisfies (Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased. Patterns are parsed with Python's
built-in regex parser.
"""

import re
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as regex_parser

# A subexpression that can match more distinct strings than this is treated as matching anything.
MAX_STRINGS = 64
# With Unicode case folding, these ASCII letters also match non-ASCII letters.
_NON_ASCII_CASE_FOLD_CHARS = "iks"


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(parts) -> Query:
    required = frozenset(parts) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(parts) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _to_query(known: set[bytes] | Query) -> Query:
    """Convert a set of exact strings to a trigram query. A query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def trigram_query(pattern: re.Pattern) -> Query:
    """Return the trigram query for `pattern`, or MATCH_ALL if no trigram is required."""
    return _to_query(
        _analyze_sequence(
            regex_parser.parse(pattern.pattern, pattern.flags), pattern.flags
        )
    )


def _analyze_sequence(nodes, flags: int) -> set[bytes] | Query:
    return _concatenate(
        [_analyze_node(opcode, argument, flags) for opcode, argument in nodes]
    )


def _concatenate(parts: list[set[bytes] | Query]) -> set[bytes] | Query:
    """Concatenate parts, taking the cross product of adjacent string sets up to MAX_STRINGS."""
    conjuncts, strings = [], {b""}
    for part in parts:
        if not isinstance(part, set):
            conjuncts += [strings, part]
            strings = {b""}
        elif len(strings) * len(part) > MAX_STRINGS:
            conjuncts.append(strings)
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of(map(_to_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode, argument, flags: int) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)], flags)
        case syntax.IN:
            return _analyze_char_class(argument, flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument, flags)
        case syntax.SUBPATTERN:
            _, add_flags, del_flags, nodes = argument
            del_flags |= re.ASCII if add_flags & re.UNICODE else 0
            return _analyze_sequence(nodes, (flags | add_flags) & ~int(del_flags))
        case syntax.BRANCH:
            branches = [_analyze_sequence(nodes, flags) for nodes in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_to_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, nodes = argument
            body = _analyze_sequence(nodes, flags)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
                return body | {b""}
            n_unrolled = min(min_repeats, 3)
            return _concatenate(
                [body] * n_unrolled + [MATCH_ALL] * (max_repeats > n_unrolled)
            )
    return MATCH_ALL


def _analyze_char_class(items, flags: int) -> set[bytes] | Query:
    characters = []
    for opcode, argument in items:
        if opcode is syntax.LITERAL:
            characters.append(chr(argument))
        elif opcode is syntax.RANGE and argument[1] - argument[0] < MAX_STRINGS:
            characters += map(chr, range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    uses_unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    is_ascii_safe = all(
        c.isascii() and c.lower() not in _NON_ASCII_CASE_FOLD_CHARS for c in characters
    )
    if uses_unicode_folding and not is_ascii_safe:
        return MATCH_ALL
    return {character.encode(errors="replace").lower() for character in characters}
