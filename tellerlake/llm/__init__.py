"""LLM training data preparation: filtering, deduplication, tokenization and archives."""
