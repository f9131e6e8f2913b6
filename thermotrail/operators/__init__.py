"""Reusable DataFrame operators that stay exact and balanced when the data is skewed by device or location."""
