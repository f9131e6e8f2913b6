"""Structured Streaming jobs over Parquet files that arrive in an inbox directory.

Each job takes ``(spark, inbox, target, every_s=None)``. It processes the available input and stops, or keeps running
if ``every_s`` is set. Progress is checkpointed inside the target, so a restart neither loses nor duplicates input.
"""
