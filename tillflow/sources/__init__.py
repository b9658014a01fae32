"""Data sources and sinks: topics, summary tables and dimension tables."""
