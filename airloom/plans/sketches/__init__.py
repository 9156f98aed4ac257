"""Approximate aggregations using sketches, whose size is fixed regardless of the input row count."""
