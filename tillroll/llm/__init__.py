"""Text corpus preparation for language model training: filtering, deduplication, mixing and token files.

The rest of the library does not depend on this package. Unless documented otherwise, functions take documents with
the columns ``doc_id`` and ``text``, treat null text as an empty string, and ignore any other columns.
"""
