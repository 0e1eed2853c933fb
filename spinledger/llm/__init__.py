"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, rows with a null id are ignored, rows with the
same id are duplicates of one document, other columns are never read regardless of their names, and
empty input produces empty output. Texts are never truncated.

Nothing else in the library imports this package.
"""
