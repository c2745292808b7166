"""Regex-based PII detection. Each rule runs in time linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from costloom.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP_OCTET = re.compile("0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_NON_DIGIT = re.compile("[^0-9]")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLE_TABLE = str.maketrans(digits, "0246813579")


def rule_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, payment cards and international phone numbers.

    Matches are leftmost and do not overlap within a kind. IP octets must be at most 255, cards
    need 13 to 19 digits and a valid Luhn checksum, and phone numbers need 9 to 15 digits. A match
    that fails validation is dropped without searching its substrings.
    """
    ips = [
        match for match in _IP.finditer(text) if all(map(is_byte, match[0].split(".")))
    ]
    cards = [
        match for match in _CARD.finditer(text) if _is_card(_extract_digits(match))
    ]
    phones = [
        match
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match)) <= 15
    ]
    spans_by_kind = [
        _find_email_spans(text),
        *(map(re.Match.span, matches) for matches in (ips, cards, phones)),
    ]
    return [
        Span(kind, *span)
        for kind, spans in zip(RULE_KINDS, spans_by_kind, strict=True)
        for span in spans
    ]


def is_byte(number: str) -> bool:
    """Return whether the digit string is empty or represents a value from 0 to 255."""
    return bool(_IP_OCTET.fullmatch(number))


def luhn_sum(number: str) -> int:
    """Compute the Luhn sum of a digit string, which is a multiple of 10 for a valid card."""
    return sum(map(int, number[-1::-2] + number[-2::-2].translate(_LUHN_DOUBLE_TABLE)))


def _extract_digits(match: re.Match) -> str:
    return _NON_DIGIT.sub("", match[0])


def _is_card(number: str) -> bool:
    return 13 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back for its local part; a forward search is quadratic on long words."""
    previous_end = 0
    for domain in _DOMAIN.finditer(text):
        lower_bound = max(previous_end, text.rfind("@", previous_end, domain.start()))
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            previous_end = domain.end()
