"""Preparation of text and vector corpora for training language models.

Each module holds one operator on DataFrames; ``kavel.llm.jobs`` applies them to
a folder of corpus tables (``documents``, ``embeddings``).
"""
