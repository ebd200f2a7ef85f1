"""Operators that prepare large text and embedding collections for language-model training."""
