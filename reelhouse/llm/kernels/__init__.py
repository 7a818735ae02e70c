"""Array kernels that run inside a task, on one partition slice or bounded tile at a time.

This package imports nothing else from the library and is pickled by value with each task, so
executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
