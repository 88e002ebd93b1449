"""Operators that prepare a text corpus for language model training. See this package's ``README.md`` for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
