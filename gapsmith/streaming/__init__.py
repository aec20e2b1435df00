"""Structured Streaming jobs built on the cleaning, merging and modelling operators."""
