"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a string ``text``, and share these conventions:

- Null text is treated as empty, and empty input yields an empty result with the usual schema.
- Metric operators return ``doc_id`` and their own columns, one row per input row, so duplicate
  rows and null ids are preserved. Other input columns are never read.
- Filtering and rewriting operators preserve the input columns, regardless of their names.
- Intermediate tables are written to the session's shared directory, so they survive executor loss.
"""
