"""Parsing of CSV records and fields.

Spark's CSV reader accepts either ``""`` or ``\\"`` as an escaped quote, but message exports mix
both. It also cannot distinguish an unclosed quote from a wrong field count. These expressions
handle both cases. All quantifiers are possessive, so matching takes linear time and constant stack
space regardless of field length.
"""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect with optionally double-quoted fields, in which ``""`` is an escaped quote.

    Quotes anywhere else are literal. With ``backslash_escapes``, a backslash is dropped and escapes
    the next character. With ``multiline``, a quoted field may span multiple lines.
    """

    separator: str
    backslash_escapes: bool
    multiline: bool

    def has_lone_quote(self, line: bytes) -> bool:
        """Return whether a line could open or close a multiline field; ``False`` rules it out."""
        return (
            self.multiline and b'"' in line and not self._enclosed_text.fullmatch(line)
        )

    def stays_inside(self, line: bytes, starts_in_quotes: bool) -> bool:
        """Return whether a line ends inside a quoted field, given whether it starts inside one."""
        return not self._closed_line.fullmatch(
            b'"' + line if starts_in_quotes else line
        )

    def ends_in_quotes(self, record: Column) -> Column:
        """Return whether a record ends inside an unclosed quoted field."""
        return record.contains('"') & ~record.rlike(rf"(?s)^{self._closed_record}\z")

    def raw_fields(self, record: Column) -> Column:
        """Split a record into fields for :meth:`value` to unescape; null if a quote is unclosed."""
        # Most quoted fields contain no escapes, so stripping their quotes here is sufficient.
        plain_open_quote = rf'"(?=[^"\\]*+"(?:{self._separator}|\z))'
        pattern = rf'(?s){self._separator}(?:{plain_open_quote})?+((?<=")[^"]*+|{self._field})"?'
        fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), record), F.lit(pattern), 1
        )
        return F.when(~self.ends_in_quotes(record), fields)

    def value(self, raw_field: Column) -> Column:
        """Unquote and unescape a field returned by :meth:`raw_fields`."""
        # Each match runs from the end of the previous match to the next doubled or closing quote.
        next_quote_pattern = rf'(?s)(?:^"|\G(?!^))((?:{self._inner_text})*+)"("|.*)'
        unescaped = F.regexp_replace(raw_field, next_quote_pattern, "$1$2")
        is_escaped = raw_field.startswith('"')
        if self.backslash_escapes:
            unescaped = F.regexp_replace(unescaped, r"(?s)\\(.?)", "$1")
            is_escaped |= raw_field.contains("\\")
        return F.when(is_escaped, unescaped).otherwise(raw_field)

    @property
    def _separator(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def _inner_text(self) -> str:
        return r'[^"\\]++|\\.' if self.backslash_escapes else '[^"]++'

    @property
    def _field(self) -> str:
        sep = self._separator
        unquoted = (
            rf"(?:[^{sep}\\]++|\\.?)*+" if self.backslash_escapes else f"[^{sep}]*+"
        )
        return f'(?:"(?:{self._inner_text}|"")*+"|(?!")){unquoted}'

    @property
    def _closed_record(self) -> str:
        return f"{self._field}(?:{self._separator}{self._field})*+"

    @cached_property
    def _closed_line(self) -> re.Pattern:
        return re.compile(self._closed_record.encode(), re.DOTALL)

    @cached_property
    def _enclosed_text(self) -> re.Pattern:
        return re.compile(f'(?:{self._inner_text}|"")*+'.encode(), re.DOTALL)


MESSAGE_EXPORT = Dialect(separator=",", backslash_escapes=True, multiline=True)
MEMBER_EXPORT = Dialect(separator=";", backslash_escapes=False, multiline=False)
MEMBER_LIST = Dialect(separator=";", backslash_escapes=False, multiline=True)
