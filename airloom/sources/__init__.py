"""Data sources and sinks: tables, the web API, raw files, CSV and relational databases."""
