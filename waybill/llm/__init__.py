"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators read documents as ``doc_id`` and
``text``, ignore other columns unless documented otherwise, and always process the full text.
"""
