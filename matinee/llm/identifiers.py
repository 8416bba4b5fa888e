"""Linear-time detection of e-mail addresses, IPv4 addresses, card numbers and phone numbers in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An identifier match. Offsets are in code points, ``end`` is exclusive and ``value`` is the normalised form."""

    kind: str
    start: int
    end: int
    value: str


def may_contain_identifiers(text: Column) -> Column:
    """Return a cheap prefilter condition that is true for every text containing an identifier."""
    return text.rlike("[0-9@]") & text.rlike(
        r"@[A-Za-z0-9-]|\+[0-9]|\.[0-9]++\.[0-9]|[0-9](?:[ -]?[0-9]){11}"
    )


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start offset and then kind.

    Matches of different kinds may overlap. A match that fails validation is discarded without retrying its substrings.
    """
    spans = [
        Span("email", *match.span(), match[0].lower()) for match in _find_emails(text)
    ]
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            spans.append(Span("ip", *match.span(), ".".join(octets)))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _NOT_DIGITS.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            spans.append(Span("card", *match.span(), digits))
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append(Span("phone", *match.span(), digits))
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield e-mail matches, trying only possible starts: the previous match's end or a new run of address characters."""
    end, last_at_index = 0, text.rfind("@")
    while end < last_at_index and (
        match := _EMAIL.match(text, end) or _EMAIL_AT_RUN_START.search(text, end)
    ):
        yield match
        end = match.end()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
