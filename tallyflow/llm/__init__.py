"""Text preprocessing for LLM training: extraction, cleaning, deduplication and mixing.

Nothing else in tallyflow depends on this subpackage.
"""
