"""Spark data pipelines for a weather-driven power-market model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so the package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
