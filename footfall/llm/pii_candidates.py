"""Find candidate PII spans in text. Every pattern runs in time linear in the text length.

``valid`` indicates whether a candidate passes the strict validator for its kind, and is null if there is none. Valid
e-mail addresses, IP addresses, card numbers and international phone numbers are *base* spans and are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from string import ascii_letters, digits
from typing import NamedTuple

from footfall.llm.pii_labelers import TOKEN_PREFIXES

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")


class Candidate(NamedTuple):
    """A candidate PII span. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    kind: str
    valid: bool | None
    base: bool


def _is_ip(value: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    number = _NOT_DIGITS.sub("", value)
    luhn_terms = (
        int(digit) << (position & 1) for position, digit in enumerate(reversed(number))
    )
    return (
        12 <= len(number) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", value)) <= 15


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


class _PatternRecognizer(NamedTuple):
    """The candidate span is the pattern's capture group, if any. Patterns start with a character class for speed."""

    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool] | None = None
    base: bool = False


_NUMERIC_RECOGNIZERS = (
    _PatternRecognizer(
        "ip",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        base=True,
    ),
    _PatternRecognizer(
        "card", re.compile(r"[0-9](?:[ -]?[0-9]){11,}+"), _is_card, base=True
    ),
    _PatternRecognizer(
        "phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, base=True
    ),
    _PatternRecognizer(
        "phone",
        re.compile(r"[(0-9](?<![\w+].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}\b"),
    ),
    _PatternRecognizer(
        "ssn",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
    ),
    _PatternRecognizer(
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    _PatternRecognizer(
        "address",
        re.compile(
            r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]++){1,3}? (?:St|Ave|Rd|Road|Lane|Drive)[a-z]{0,4}\b"
        ),
    ),
)
# A secret is a long assigned or quoted value, a bearer token, or a word with a well-known access token prefix.
_SECRET_PATTERNS = (
    re.compile(r"""[=:"'] ?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,}+={0,2})"""),
    re.compile(r"earer ([A-Za-z0-9_+/-]{20,}+={0,2})"),
    *(
        re.compile(
            rf"({prefix}(?<![\w-]{prefix})[A-Za-z0-9_-]{{16,}}+(?:\.[A-Za-z0-9_-]{{16,}}+)*+)"
        )
        for prefix in TOKEN_PREFIXES
    ),
)
# The lookahead allows overlaps, so three consecutive capitalised words yield two candidate pairs.
_NAME = re.compile(r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?= ([A-ZÀ-Þ][a-zß-ÿ]++)\b)")


def find_candidates(text: str) -> list[Candidate]:
    """Return the base spans in ``text``, plus all other candidates that do not overlap a base span."""
    candidates = [*_find_emails(text), *_find_secrets(text)]
    for kind, pattern, validator, is_base in (
        _NUMERIC_RECOGNIZERS if _DIGIT.search(text) else ()
    ):
        for match in pattern.finditer(text):
            is_valid = validator(match[pattern.groups]) if validator else None
            candidates.append(
                Candidate(
                    *match.span(pattern.groups), kind, is_valid, is_base and is_valid
                )
            )
    candidates += [
        Candidate(match.start(), match.end(1), "name", None, False)
        for match in _NAME.finditer(text)
    ]

    base_spans = sorted(candidate[:2] for candidate in candidates if candidate.base)
    starts = [start for start, _ in base_spans]
    max_ends = [0, *accumulate((end for _, end in base_spans), max)]
    return [
        span
        for span in candidates
        if span.base or max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _find_secrets(text: str) -> Iterator[Candidate]:
    """Yield secret candidates, resolving overlaps by keeping the leftmost-longest match."""
    spans = (
        match.span(1)
        for pattern in _SECRET_PATTERNS
        for match in pattern.finditer(text)
    )
    last_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= last_end:
            yield Candidate(start, end, "secret", None, False)
            last_end = end


def _find_emails(text: str) -> Iterator[Candidate]:
    """Yield leftmost e-mail addresses, matching the domain first: trying a local part at every offset is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Candidate(start, domain.end(), "email", True, True)
            min_start = domain.end()
        else:
            min_start = domain.start() + 1
