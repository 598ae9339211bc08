"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. A word is a sequence of
characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
