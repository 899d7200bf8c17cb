"""Operators that prepare text for language-model training: cleaning, scanning, deduplication,
scoring and packing of document tables with the columns ``doc_id`` and ``text``."""
