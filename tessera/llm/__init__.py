"""Preparing text for language-model training: filtering, deduplication, privacy, mixing, encoding."""
