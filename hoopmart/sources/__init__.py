"""Data sources and sinks: input tables, feed responses, CSV files and stored tables."""
