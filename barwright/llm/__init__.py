"""Operators that turn a web-scale text corpus into training data for language models.

Nothing else in the library imports this package. Unless its docstring says otherwise, an operator
follows these rules:

- It takes documents as a DataFrame with ``doc_id BIGINT`` and ``text STRING``, and processes each
  text in full, without truncation.
- It returns every input row with its result columns added. A result column overwrites an input
  column of the same name; all other columns pass through unchanged, regardless of their names.
- A null text is treated as an empty string. A null ``doc_id`` is treated as a regular id.
- Duplicate rows each get the same result, and an empty input produces an empty output.
"""
