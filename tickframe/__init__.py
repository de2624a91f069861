"""Spark jobs for daily prices, indicators, forecasts, web sessions and vector search."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
