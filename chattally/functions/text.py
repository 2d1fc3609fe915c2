"""Column expressions for tokenizing message text and extracting mentions and lists."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# List the characters explicitly: Java compiles such a character class to a single bit set, which
# matches about five times faster than a union of ranges or of \w and \s.
_ASCII_WORD = string.ascii_letters + string.digits + "_"
_ASCII_DELIMITERS = r"'\t\n\x0B\f\r"

# Maps each alphabet to (word characters, delimiters other than the space).
_ALPHABETS = {
    "ascii": (_ASCII_WORD, _ASCII_DELIMITERS),
    "unicode": (_ASCII_WORD + r"\p{L}\p{N}", _ASCII_DELIMITERS + r"\u2019"),
}
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def tokenize(text: Column | str, alphabet: str = "ascii") -> Column:
    """Split text into lowercase words, preserving order. Null input returns null.

    Whitespace and apostrophes are delimiters. Any other character outside the alphabet is removed
    without splitting the word: with ``"ascii"``, ``L'été`` gives ``l`` and ``t``, and
    ``Zo-Bal!`` gives ``zobal``. ``"unicode"`` keeps all letters and numbers, and also treats the
    curly apostrophe as a delimiter.
    """
    if alphabet not in _ALPHABETS:
        raise ValueError(
            f"alphabet must be one of {sorted(_ALPHABETS)}, not {alphabet!r}"
        )
    word_chars, delimiters = _ALPHABETS[alphabet]
    stripped = F.regexp_replace(text, f"[^ {delimiters}{word_chars}]", "")
    space_delimited = F.regexp_replace(stripped, f"[{delimiters}]", " ")
    return F.array_remove(F.split(lower_case(space_delimited, alphabet), " "), "")


def raw_tokens(text: Column | str) -> Column:
    """Extract the tokens that :func:`tokenize` normalizes, stripping only surrounding symbols."""
    word_chars = r"\p{L}\p{N}_"
    pattern = rf"[{word_chars}](?:[^ {_ASCII_DELIMITERS}]*[{word_chars}\p{{M}}])?"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_case(text: Column, alphabet: str = "unicode") -> Column:
    """Lowercase text independently of the executors' locale."""
    if alphabet == "ascii":
        return F.lower(text)
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_stop_word(entry: Column | str) -> Column:
    """Lowercase a stop-word entry and trim surrounding spaces and control characters."""
    return lower_case(F.btrim(entry, F.lit(_SPACE_AND_CONTROLS)))


def mentioned_ids(text: Column | str) -> Column:
    """Extract IDs from ``<@id>`` and ``<@!id>``, keeping duplicates. Skip role and channel tags."""
    return F.regexp_extract_all(text, F.lit("<@!?([0-9]+)>"), 1)


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-empty items."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda item: F.trim(item)), ""
    )


def file_extension(link: Column) -> Column:
    """Return the lowercase file extension of a URL, or an empty string if it has none."""
    name = F.substring_index(F.substring_index(link, "?", 1), "/", -1)
    return F.when(
        name.contains("."), lower_case(F.substring_index(name, ".", -1))
    ).otherwise("")


def display_name() -> Column:
    """Return a member's nickname, falling back to account name, then ID, if null or empty."""
    name_cols = [
        F.nullif(F.col(name), F.lit("")) for name in ("nickname", "member_name")
    ]
    return F.coalesce(*name_cols, F.col("member_id"))
