"""Text corpus preparation for language model training.

The operators take ``docs``, a DataFrame with a ``text`` and usually a ``doc_id`` column. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with null ids;
- added columns overwrite input columns of the same name, and other columns are preserved;
- empty input produces an empty DataFrame with the usual output schema.

Words, n-grams and shingle sets are identified by 64-bit hashes.
"""
