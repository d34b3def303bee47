"""Analyses implemented as DataFrame transformations, independent of storage paths and record formats."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
