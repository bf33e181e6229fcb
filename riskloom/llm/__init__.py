"""Corpus preparation for language model training: filtering, deduplication, mixing, packing and formatting.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Throughout the package, null text is treated as
empty, texts are processed in full, and empty input produces empty output. Reporting functions return only their own
output columns; functions that filter or replicate rows preserve all input columns, regardless of their names.
"""
