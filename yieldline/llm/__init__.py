"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it compares documents.
All operators follow these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are processed whole. Memory per task scales with the longest text, not with corpus size.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Output columns overwrite existing columns of the same name.
- When documents are compared, rows that share a ``doc_id`` count as one document. Rows with a null
  id are excluded from comparison and passed through unchanged.

Nothing else in the library depends on this package.
"""
