"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Both may contain nulls and duplicates, and null
text is treated as empty. Other columns are ignored or passed through unchanged, regardless of their names.
"""
