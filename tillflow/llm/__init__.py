"""Operators that turn a raw text corpus into training data for language models.

Documents have the columns ``doc_id`` and ``text``; vectors have ``vec_id`` and ``embedding``. Unless
an operator documents otherwise:

- null text is treated as an empty string, and input text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
