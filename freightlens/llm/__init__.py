"""Operators that turn a text corpus into training data, each a Spark job over DataFrames."""

import sys

from pyspark import cloudpickle

# Tasks get these modules' functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
