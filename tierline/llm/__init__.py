"""Prepare text corpora for LLM training: filtering, deduplication, search, tokenization and archive processing."""
