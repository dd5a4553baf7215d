"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless
documented otherwise:

- Each input row produces one output row, and empty input produces empty output.
- Other columns pass through unchanged, including nulls. A column with the same name as an output column is overwritten.
- Null text is treated as an empty string. Each text is loaded in full and must fit in a single task's memory.
- Null `doc_id` values sort last.
- Rows with the same `doc_id` and `text` are treated as one document and all receive the same result.
"""
