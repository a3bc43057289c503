"""Operators that prepare training data for language models: dedup, quality, mixing, tokens, chat, pages."""
