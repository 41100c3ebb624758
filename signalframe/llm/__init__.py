"""LLM training data preparation: filtering, deduplication, search, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Texts are always processed in
full. Each operator's docstring describes how it handles nulls, duplicate rows and empty inputs.
"""
