"""Operators that prepare a text corpus for training language models.

They take a table of documents with ``doc_id`` and ``text`` columns, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Words are delimited by ASCII whitespace, unless an operator specifies otherwise.
- ``doc_id`` may be duplicated or missing. Duplicate rows count as separate documents.
- An output column overwrites an input column of the same name. Other columns are ignored.
- Empty input produces an empty result with the usual schema.
"""
