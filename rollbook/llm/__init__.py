"""LLM training data preparation: filtering, deduplication, sanitisation, mixing, packing and storage.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and null text is treated as an
empty string. Reporting operators ignore the columns they do not need; operators that pass input rows through preserve
all input columns, regardless of their names. :mod:`rollbook.llm.queries` applies each operator to a directory of
tables.

Nothing else in the library depends on this package.
"""
