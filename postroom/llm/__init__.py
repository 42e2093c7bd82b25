"""Prepare a text corpus for language model training: cleaning, deduplicating, mixing, scoring and tokenizing.

Operators take DataFrames. A document table has at least `doc_id` and `text`; both are nullable and duplicate rows are
allowed. When an operator passes input columns through, its output columns overwrite any with the same name.
The rest of the library does not depend on this package.
"""
