"""Data sources and sinks: input table definitions, versioned targets, databases and shared scratch storage."""
