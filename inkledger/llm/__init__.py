"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators read only
the columns they document, so extra columns never collide with internal ones. ``doc_id`` may be duplicated or null:
operators with per-document output return one row per input row. Nothing else in the library depends on
this package.
"""
