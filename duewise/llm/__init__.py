"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with `doc_id` (long) and `text` (string) columns. Null
text is treated as an empty string, and empty input produces empty output. Operators that return
documents pass all other columns through unchanged, regardless of name; those that return a report
ignore them. No other part of `duewise` imports this package.
"""
