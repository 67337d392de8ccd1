"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if it is a duplicate or has a duplicate or null id.
- Empty input gives an empty result with the usual schema.
- Other columns are never read. Added columns overwrite existing columns of the same name.
"""
