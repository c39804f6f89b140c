"""Vectorized kernels that run inside Spark tasks, on one Arrow batch of features at a time.

These modules import only NumPy and Arrow and are pickled by value, so the library does not need
to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
