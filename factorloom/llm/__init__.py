"""Text corpus preprocessing for language model training.

The operators take a table of documents with an integer ``doc_id`` and a ``text`` column, and share
these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as replacement characters.
- Each text is loaded in full, so it must fit in a task's memory.
- Null or duplicate ``doc_id`` values are passed through; each input row produces one output row.
- Other columns are ignored regardless of name; filtering operators return them unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
