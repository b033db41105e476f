"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Document tables have an integer ``doc_id`` and a ``text`` column. IDs may be null or duplicated, and
other columns may have any name. Nothing else in the library depends on this package.
"""
