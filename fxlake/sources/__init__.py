"""Data sources and sinks: providers, files, tables and databases."""
