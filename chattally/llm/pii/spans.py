"""Extract rule-based PII spans and candidate spans for model scoring from a line of text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban", "secret")

# Every span contains or follows a match of this pattern, so non-matching lines can be skipped.
PREFILTER_PATTERN = r"[0-9@=:]|[\[(]at[\])]|[A-Z_][A-Za-z_]{19}"

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RUN = re.compile(r"[0-9]+")

# Permissive patterns for each kind. They favour recall, and their matches may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        (
            "email",
            r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?[\w-]++"
            r"(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]++)++",
        ),
        ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        (
            "card",
            r"\b[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        ),
        ("national_id", r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
        ("secret", r"(?<![\w+/-])(?=[a-z+/-]*+[A-Z0-9_])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        ("secret", r"""[=:] ?["']?(?P<value>[^\s"',;]{5,}[^\s"',;.])"""),
    ]
]
_DIGIT_GROUPS = re.compile(
    r"(?<![\w.+-])\+?\(?[0-9]++(?:(?:[ .-]| ?\(|\)[ -]?)[0-9]++)*+"
)


class Span(NamedTuple):
    """A labelled text range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int

    def moved(self, offset: int) -> "Span":
        """Return a copy shifted by ``offset``, converting line positions to document positions."""
        return Span(self.kind, self.start + offset, self.end + offset)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return "".join(_DIGIT_RUN.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97


def rule_spans(line: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass validation, in linear time."""
    prev_at_pos = email_end = 0
    for match in _AT_DOMAIN.finditer(line):
        # The local part ends at the "@", so scan backwards from there without rescanning any text.
        before = line[max(prev_at_pos, email_end) : match.start()]
        prev_at_pos = match.start()
        local_length = len(before) - len(before.rstrip(_EMAIL_LOCAL_CHARS))
        if local_length:
            email_end = match.end()
            yield Span("email", match.start() - local_length, email_end)
    for match in _IP.finditer(line):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(line):
        if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(line):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def candidate_spans(line: str) -> list[Span]:
    """Return a sorted list of all candidate PII spans in ``line``.

    In a run of digit groups, every prefix of whole groups with 7 to 15 digits is a phone candidate.
    """
    spans = {
        Span(kind, *match.span(match.lastgroup or 0))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    for match in _DIGIT_GROUPS.finditer(line):
        n_digits = 0
        for group in _DIGIT_RUN.finditer(line, *match.span()):
            n_digits += len(group[0])
            if 7 <= n_digits <= 15:
                spans.add(Span("phone", match.start(), group.end()))
    return sorted(spans)
