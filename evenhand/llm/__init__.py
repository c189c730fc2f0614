"""Operators that prepare text corpora for language model training. See this package's README.md."""

from evenhand.cluster import register_module_by_value

register_module_by_value(__name__)
