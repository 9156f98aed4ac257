"""Data quality checks for the catalog, the feeds and the stored time series."""
