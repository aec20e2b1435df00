"""Operators that turn raw documents, web pages and conversations into training data for language models."""

from gapsmith.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
