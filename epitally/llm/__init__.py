"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` (BIGINT) and ``text`` columns. Other columns
may have any names. Nothing else in the library depends on this package.
"""
