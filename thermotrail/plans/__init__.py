"""Analyses written as DataFrame transformations, each followed by the named query that runs it."""
