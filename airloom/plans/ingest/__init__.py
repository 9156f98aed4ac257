"""Ingest API data into the raw zone for the cities in the catalog."""
