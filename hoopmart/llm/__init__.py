"""Text preprocessing for language model training: filtering, deduplication, labelling and mixing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, and documents are processed whole. A task holds a few megabytes of
  text in memory at a time, or a single document if that is larger.
- ``doc_id`` may be null or duplicated. Documents are ordered by ``doc_id``, nulls last, and then by
  text hash. Every input row gets a result, and rows with the same id and text get the same result.
- Empty input produces empty output.
- Other columns are never read. When an operator passes them through, an input column with the same
  name as an output column is overwritten.

No other part of the library imports this package.
"""
