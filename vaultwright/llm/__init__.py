"""Operators for preparing language model training data from a text corpus.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, malformed UTF-8 is treated as U+FFFD, and text is never truncated.
- An operator that adds columns returns one row per input row, including duplicates and rows with null ids.
  It overwrites existing columns with the same name as its outputs and preserves the rest.
- Empty input produces an empty result with the usual schema.
"""
