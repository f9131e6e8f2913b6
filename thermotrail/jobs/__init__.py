"""Batch jobs that write data. Each takes its paths as arguments; the named queries run them in scratch directories."""
