"""Prepare text corpora for training language models: clean, deduplicate, decontaminate, encode and archive them.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- invalid UTF-8 bytes never fail a job; they are replaced with U+FFFD wherever text is decoded;
- empty input produces an empty result with the usual schema;
- operators that return documents pass extra columns through, overwriting any that share an output column's name.
"""
