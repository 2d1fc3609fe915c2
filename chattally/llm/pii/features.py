"""Extract format and context features for candidate PII spans."""

import ipaddress
import math
import re
from collections import Counter

from chattally.llm.pii.spans import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Cue words that typically precede each kind of PII, or a non-PII value ("harmless").
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "taxpayer", "passport", "insurance"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "key",
        "apikey",
        "bearer",
    ),
    "harmless": (
        "order",
        "invoice",
        "version",
        "build",
        "commit",
        "sha",
        "isbn",
        "total",
        "date",
    ),
}
# API key and access token prefixes used by popular services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_CONTEXT_CHARS = 32
_CUE_TO_KIND = {word: kind for kind, words in CUES.items() for word in words}
_DATE = re.compile(
    r"(?:19|20)\d\d([-./])[01]\d\1[0-3]\d|[0-3]\d([-./])[01]\d\2(?:19|20)\d\d"
)
_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")


def describe(line: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span, in a fixed feature order."""
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    value = line[span.start : span.end]
    features = (
        *kind_one_hot,
        *_format_features(value, span.kind),
        *_context_features(before, after, span.kind),
    )
    return list(map(float, features))


def _format_features(value: str, kind: str) -> list[float]:
    length = len(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / length for count in Counter(value).values()]
    return [
        length,
        sum(group_lengths),
        sum(group_lengths) / length,
        sum(map(str.isupper, value)) / length,
        sum(map("0123456789abcdef".__contains__, value)) / length,
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len(_RUNS.findall(value)) / length,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        *map(value.count, " .-(/"),
        value[0] == "+",
        value[0] == "0",
        value[-1].isalpha(),
        value.startswith(KEY_PREFIXES),
        bool(_DATE.match(value)),
        _is_valid(value, kind),
    ]


def _context_features(before: str, after: str, kind: str) -> list[float]:
    cues = [
        _CUE_TO_KIND.get(word) for word in re.findall(r"[^\W\d_]+", before.lower())[-3:]
    ]
    next_digits = re.match(r"[ .()-]{1,2}([0-9]+)", after)
    return [
        kind in cues[-1:],
        kind in cues,
        "harmless" in cues,
        bool(re.search(r"""[=:] ?["']?\Z""", before)),
        bool(re.search(r"[0-9][ .()-]{1,2}\Z", before)),
        len(next_digits[1]) if next_digits else 0,
        bool(next_digits) and not after.startswith(" "),
    ]


def _is_valid(value: str, kind: str) -> bool:
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    try:
        return kind == "ip" and not ipaddress.IPv6Address(value).is_reserved
    except ipaddress.AddressValueError:
        return False
