"""Corpus preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame with a ``text`` column. Those that compare rows also need an integer ``doc_id``.
"""
