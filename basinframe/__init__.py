"""Turn messy river-basin measurements into audited, model-ready tables with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialised with their
# tasks and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
