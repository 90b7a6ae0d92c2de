"""Operators that prepare text for training language models: archive, extract, filter, deduplicate, tokenise."""
