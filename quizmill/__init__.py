"""Build, answer and evaluate banks of multiple-choice exam questions on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
