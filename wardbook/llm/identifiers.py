"""PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each PII type. A match that fails validation is discarded
without retrying a shorter one. Runtime is linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so most texts can skip the full scan.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]|\+[0-9]|[0-9]([ -]?[0-9]){13}"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Mention(NamedTuple):
    """A detected entity, with its span in code points and its normalized `value`."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield the PII mentions in a text, grouped by type in `PII_TYPES` order."""
    yield from _find_emails(text)
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention("ip", *match.span(), ".".join(octets))
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := _NON_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Mention("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        if 10 <= len(digits := _NON_DIGIT.sub("", match[0])) <= 15:
            yield Mention("phone", *match.span(), digits)


def _find_emails(text: str) -> Iterator[Mention]:
    """Match each domain, then scan backward for the local part. A forward search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Mention(
                "email", start, domain.end(), text[start : domain.end()].lower()
            )
        search_start = domain.end() if has_local_part else domain.start()


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )
