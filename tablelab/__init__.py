"""tablelab: recommendation, text and statistics jobs for a movie-rating service, on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers (pandas UDFs, sinks) are
# shipped to the executors by value, so the package need not be installed
# on every worker node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
