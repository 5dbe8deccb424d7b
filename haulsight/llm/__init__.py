"""Prepare LLM training data: extraction, filtering, deduplication, mixing and formatting.

Nothing else in the library depends on this subpackage.
"""
