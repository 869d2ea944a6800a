"""Batch jobs: each takes a session and a data folder and wires sources to operators and models."""
