"""Operators that clean, deduplicate, tokenise and pack text corpora for model training."""
