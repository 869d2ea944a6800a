"""Spark jobs that relate bicycle counts to the weather."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Serialize functions by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
