"""Operators that turn a large collection of texts into training data for language models."""
