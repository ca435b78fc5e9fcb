"""Detect e-mail addresses, IP addresses, card numbers and phone numbers in time linear in the text length."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_domain(match: str) -> bool:
    return "@" in match


def _is_ip_address(match: str) -> bool:
    octets = (part.lstrip("0") or "0" for part in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[0::2])) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15


# Regex and validator for each kind of identifier. Retrying a failed match from every character takes quadratic time,
# so the email pattern also consumes runs with no domain, and the IP pattern never starts inside a run of digits.
DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _has_domain,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}

# One alternative per detector, in the order above. Every identifier matches one; years, prices and handles do not.
# The shared leading character class lets the JVM scan plain text quickly.
PREFILTER_PATTERN = (
    r"[0-9@](?:"
    r"(?<=@)[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"|(?:\.[0-9]++){3}"
    r"|(?:[ -]?[0-9]){13}"
    r"|(?<=\+[0-9])[ ().0-9-]{9}"
    r")"
)


def find_identifiers(text: str) -> list[Span]:
    """Return each detector's leftmost non-overlapping matches, excluding those that fail validation.

    Offsets are in code points. Spans are ordered by start, then by detector. Spans of different kinds may overlap.
    """
    spans = (
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span.start)
