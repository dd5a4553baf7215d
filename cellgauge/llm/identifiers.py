"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_SEQUENCE_RE = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_NON_DIGIT_RE = re.compile(r"[^0-9]")


class Candidate(NamedTuple):
    """A span of code points that matches an identifier pattern, and whether it passes validation."""

    kind: str
    start: int
    end: int
    is_valid: bool


def find_candidates(text: str) -> list[Candidate]:
    """Return the leftmost non-overlapping matches of each kind, sorted by kind, then start. Runs in linear time."""
    candidates = list(_find_emails(text))
    for numeric_match in _NUMERIC_SEQUENCE_RE.finditer(text):
        for kind, pattern, validator in (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        ):
            candidates += [
                Candidate(kind, *m.span(), validator(m[0]))
                for m in pattern.finditer(text, *numeric_match.span())
            ]
    return sorted(
        candidates, key=lambda candidate: IDENTIFIER_KINDS.index(candidate.kind)
    )


def _find_emails(text: str) -> Iterator[Candidate]:
    """Find emails by scanning backwards from each domain, to avoid trying a mailbox match at every character."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Candidate("email", start, domain.end(), True)
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_NON_DIGIT_RE.sub("", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_RE.sub("", match)) <= 15
