"""Operators that prepare a text corpus for training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. See its README.md for what each operator does.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
