"""Gaussian mixture topic modelling for words and news stories on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the small NumPy helpers by value with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
