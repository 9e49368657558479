"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Row-level operators (encoding, quality scores) return one result per input row.
- Cross-row operators require IDs. They drop rows with a null ID and deduplicate the rest
  by ID; see ``corpus.deduplicate_by_id``.
- Extra input columns never affect an operator, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
