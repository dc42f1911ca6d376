"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

This subpackage is independent of the market-data code, which never imports it.
"""
