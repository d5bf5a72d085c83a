"""Operators that turn a raw text corpus into training data for a language model.

All operators follow these conventions; their docstrings describe any additional behaviour.

- An operator reads only its documented columns. Others are ignored or passed through unchanged,
  so their names cannot collide with its internal columns.
- Null text is treated as empty. A null language or source forms its own group.
- Every row is a document, even if its id is null or duplicated.
- Texts are never truncated.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
