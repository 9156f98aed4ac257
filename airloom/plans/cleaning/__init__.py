"""Build the clean table from raw documents: validate, flatten, deduplicate and sort."""
