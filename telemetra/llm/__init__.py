"""Operators that prepare text, links and vectors as training data for language models."""
