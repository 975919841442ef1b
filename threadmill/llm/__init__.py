"""Operators that turn a corpus of documents into training data for language models.

This package is optional: it depends on the rest of the library, but not the reverse.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
