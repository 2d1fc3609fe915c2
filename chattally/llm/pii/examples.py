"""Generate synthetic PII training examples for an unlabelled corpus.

Fake PII values and hard negatives are inserted among words sampled from the corpus. This provides
ground-truth spans without requiring real personal data.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.documents import text_or_empty
from chattally.llm.pii.features import CUES, KEY_PREFIXES
from chattally.llm.pii.model import SPANS_ARROW_TYPE, SPANS_TYPE
from chattally.llm.pii.spans import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from chattally.workers import Batches, map_batches

# Character set for each template placeholder. ``~`` expands to a word from the sampled passage.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        "~.##@~.com",
        "~ [at] ~ [dot] org",
        "~(at)~.de",
        "~_~ @ ~.net",
        "~@~ dot com",
    ),
    "ip": (
        "2&&&:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2&&&:&&&::&&&&",
        "2&&&:&&&&:&&::&:&&&",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        *("+1 (%##) %##-####", "(%##) %##-####", "%##-%##-####", "+%# %## #######"),
        *("0% ## ## ## ##", "+%# % ## ## ## ##", "0%# #### ####", "+%#%#########"),
    ),
    "national_id": ("%##-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00" + "#" * 20,
        "GB00 ^^^^ #### #### #### ##",
    ),
    "secret": (
        *(prefix + "^" * 16 for prefix in KEY_PREFIXES if prefix.isupper()),
        *(prefix + "*" * 32 for prefix in KEY_PREFIXES if not prefix.isupper()),
    ),
}
# Templates that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("%###############", "#### #### #### ####"),
    "phone": ("%#########", "0%########", "%## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*" * 10,
        "*" * 24,
        "~####!",
        "~-~-##",
    ),
}
# Hard negatives: templates that are never PII.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "20##-0%-2# 1#:3#:0#",
        "1#:2#:4#",
        "%.##.####.###",
        "1%##-20##",
    ),
    *(
        "%#.###.###",
        "% ### ###",
        "#.#######",
        "978-#-###-#####-#",
        "1##.%#.2##.##",
        "%#.1##.#.1##",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "~@#.##.#",
        "~ @ ##.##",
        "https://~.org/~/##",
    ),
    *("~_~_~_~_~", "~/~/~/~_##", "~: ~~", "~=~~", "&&::&&", "XX## #### #### #### ####"),
)
_CUE_SEPARATORS = (" ", " ", ": ", "=", ' = "', " is ", '": "', " no. ")
_DEFAULT_CONTEXT = "Some plain words stand before and after each of the planted values."


def generate_synthetic_examples(
    docs: DataFrame, n_lines: int = 8000, n_docs: int = 1000
) -> DataFrame:
    """Generate ``n_lines`` rows of ``text`` and ``spans`` using words from ``n_docs`` documents."""
    prose = F.regexp_extract(text_or_empty(), r"\p{L}[\p{L} ,.]{80,200}", 0).alias(
        "prose"
    )
    shuffled = docs.select(prose, F.xxhash64("doc_id").alias("turn")).orderBy(
        "turn", "prose"
    )
    passages = [row.prose for row in shuffled.take(n_docs) if row.prose] or [
        _DEFAULT_CONTEXT
    ]

    def generate_lines(batches: Batches) -> Batches:
        for batch in batches:
            lines = [_SyntheticLine(seed, passages) for seed in batch["id"].to_pylist()]
            spans = pa.array([line.spans for line in lines], SPANS_ARROW_TYPE)
            yield pa.record_batch(
                {"text": [line.text for line in lines], "spans": spans}
            )

    return map_batches(
        docs.sparkSession.range(n_lines),
        generate_lines,
        f"text string, spans {SPANS_TYPE}",
    )


class _SyntheticLine:
    """A line of sampled words containing two synthetic values, which may be adjacent."""

    def __init__(self, seed: int, passages: list[str]):
        self._random = rng = Random(seed)
        self._words = rng.choice(passages).split()
        self.text, self.spans = "", []
        for _ in range(2):
            self._add_prose()
            self._add_value(rng.choice(KINDS), rng.random())
        self._add_prose()

    def _add_prose(self) -> None:
        words = self._random.choices(self._words, k=self._random.randrange(6))
        self.text += "".join(f"{word} " for word in words)

    def _add_value(self, kind: str, draw: float) -> None:
        choice = self._random.choice
        if draw < 0.4:
            self._add(self._valid(kind), choice([kind, None]), kind)
        elif draw < 0.7:
            kind = choice(list(_AMBIGUOUS_TEMPLATES))
            cue = choice([kind, kind, "harmless", None, None])
            value = self._fill(choice(_AMBIGUOUS_TEMPLATES[kind]))
            is_card = (
                kind == "card" and cue is None and passes_luhn(extract_digits(value))
            )
            self._add(value, cue, kind if cue == kind or is_card else None)
        elif draw < 0.95:
            self._add(
                self._fill(choice(_NON_PII_TEMPLATES)), choice(["harmless", None]), None
            )
        else:
            long_word = self._fill("~" * 20)[: self._random.randrange(20, 30)]
            self._add(choice([long_word.upper(), long_word.capitalize()]), None, None)

    def _add(self, value: str, cue: str | None, kind: str | None) -> None:
        choice = self._random.choice
        separator = choice(_CUE_SEPARATORS) if cue else ""
        self.text += choice(CUES[cue]) + separator if cue else ""
        if kind:
            self.spans.append(Span(kind, len(self.text), len(self.text) + len(value)))
        self.text += value + (
            '" ' if separator.endswith('"') else choice([" ", " ", ", ", ". "])
        )

    def _valid(self, kind: str) -> str:
        value = self._fill(self._random.choice(_PII_TEMPLATES[kind]))
        if kind == "card":
            candidates = (value[:-1] + digit for digit in string.digits)
            return next(
                card for card in candidates if passes_luhn(extract_digits(card))
            )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        return value

    def _fill(self, template: str) -> str:
        choices = _PLACEHOLDERS | {
            "~": [word.strip(",.").lower() or "a" for word in self._words]
        }
        return "".join(
            self._random.choice(choices.get(char, char)) for char in template
        )
