"""Spark jobs for node classification on large citation graphs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and Arrow installed but not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
