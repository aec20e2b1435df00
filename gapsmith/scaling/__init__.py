"""Shared utilities for running operators safely on large, skewed input."""
