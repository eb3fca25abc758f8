"""Operators that prepare text for training language models: scoring, labelling, duplicates, encoding and packing."""
