"""Operators that turn a corpus into training data for language models.

Nothing else in the library depends on this package. Documents have a ``doc_id`` and a ``text``.
A word is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
