"""Atomic loads of the star schema into Parquet or a relational database, and load audits."""
