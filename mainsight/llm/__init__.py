"""Text corpus preprocessing for language model training.

All operators handle the following edge cases the same way, and document any others individually:

- Null text is treated as empty. Invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- An empty input produces an empty result with the usual schema.
- Operators that add columns overwrite columns of the same name and preserve all others. They
  return one row per input row, including duplicates.
"""
