"""Extract assignments from source code and configuration, in any language and at any position in a text.

A single lexer handles the common syntaxes: ``name = value`` and its variants (``:``, ``:=``, ``=>``, with
quoted, subscripted or annotated names), ``<name>value</name>``, a ``name`` entry followed by a
``value`` entry, and passwords embedded in URLs. A value is a concatenation of literals and references.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.-])-{{0,2}}(?P<name>{_NAME})(?:
        >(?P<element>[^<>\n]++)(?=</(?P=name)>)
      | ://[^\s:/@]*+:(?P<url_password>[^\s/@]++)(?=@)
      | ["']?\]?[ \t]*+(?::[ \t]*+[\w&\[\]]++[ \t]++=|:=|=>|[+?]?=(?!=)|:(?![:/]))[ \t]*+
    )""",
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    rf"""[bfru@]{{0,2}}(?P<quote>\"\"\"|["'`])(?P<quoted>(?:\\.|(?!(?P=quote)).)*+)(?P=quote)
      | \$[{{(](?P<variable>{_NAME})[}})]
      | (?![\w+]++://[^\s/@]*+@)(?P<bare>(?:[^\s"'`,;(){{}}\[\]<>?&]|[?&](?!\w++=))++)(?![(\[])""",
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+\+[ \t]*+|[ \t]\.[ \t]|(?<=["'])[ \t]++(?=["'])|(?=\$[{(])"""
)
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME})\}}|^\$([A-Za-z_]\w*+)$", re.ASCII)
_NAME_FIELDS = ("name", "key")


class Term(NamedTuple):
    """One part of a value. ``form`` is quoted, reference, or bare (either an unquoted literal or an identifier)."""

    form: str
    start: int
    text: str


class Assignment(NamedTuple):
    name: str
    terms: list[Term]


def _parse_quoted_terms(start: int, content: str) -> Iterator[Term]:
    """Split a quoted string into literal parts and interpolated references."""
    offset = 0
    for reference in _INTERPOLATION.finditer(content):
        yield Term("quoted", start + offset, content[offset : reference.start()])
        yield Term(
            "reference", start + reference.start(), reference[reference.lastindex]
        )
        offset = reference.end()
    yield Term("quoted", start + offset, content[offset:])


def _value(text: str, start: int) -> tuple[list[Term], int]:
    """Parse the value at ``start`` and return its terms and the position at which to resume scanning.

    Scanning resumes inside a trailing quoted string, since it may be a connection string with nested assignments.
    """
    terms, resume_pos = [], start
    while term := _TERM.match(text, start):
        if term["quote"]:
            terms += _parse_quoted_terms(
                resume_pos := term.start("quoted"), term["quoted"]
            )
        else:
            terms.append(
                Term(
                    "bare" if term["bare"] else "reference",
                    term.start(),
                    term[term.lastgroup],
                )
            )
            resume_pos = term.end()
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            break
        start = concat_match.end()
    return terms, resume_pos


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield all assignments in order. Non-constant values, such as function calls, have no terms."""
    position, pending_name = 0, None
    while target := _ASSIGNMENT_TARGET.search(text, position):
        name = "password" if target["url_password"] else target["name"]
        position = target.end()
        if target.lastgroup == "name":
            terms, position = _value(text, position)
        else:
            terms = _parse_quoted_terms(
                target.start(target.lastgroup), target[target.lastgroup]
            )
        terms = [term for term in terms if term.text]
        is_name_field = name.lower() in _NAME_FIELDS and len(terms) == 1
        yield Assignment(
            pending_name if pending_name and name.lower() == "value" else name, terms
        )
        pending_name = terms[0].text if is_name_field else None
