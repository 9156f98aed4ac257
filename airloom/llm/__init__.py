"""Text corpus preparation for training: filtering, deduplication, scanning, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string. Texts are loaded in full, so task memory scales with the longest one.
- Null IDs are passed through like any other, and sort last when IDs are compared.
- Rows with the same ID and text count as one document, and each row receives that document's result. Rows that share
  only an ID are different documents.
- Other columns are ignored, regardless of name. The `drop_` functions return them unchanged.
- Empty input produces an empty DataFrame with the usual output schema.
"""
