"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as
  empty.
- Documents are never truncated, and an empty corpus produces an empty result.
- Row-level operators append columns, replacing any existing columns of the same name.
- Cross-row operators read only the columns they specify, so other columns cannot affect them.
  They return one row per input row, even when ids are null or duplicated.
"""
