"""Operators that convert crawled pages, documents and conversations into LLM training data.

Nothing else in the library depends on this subpackage. ``jobs`` applies the operators to a directory of tables.
"""
