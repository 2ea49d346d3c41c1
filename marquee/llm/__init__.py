"""Operators that prepare text for training language models: counting, filtering, linking, packing."""
