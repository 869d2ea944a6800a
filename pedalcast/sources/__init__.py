"""Readers for input data, and readers and writers for job outputs."""
