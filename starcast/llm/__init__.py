"""Text and embedding preprocessing for LLM training: scanning, filtering, deduplication, tokenization and search."""
