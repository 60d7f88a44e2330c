"""Operators that prepare text, vectors and crawls as training data for language models."""
