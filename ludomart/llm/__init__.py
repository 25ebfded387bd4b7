"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Each operator selects its input columns by name
and ignores the rest, so additional columns cannot cause name collisions.
"""
