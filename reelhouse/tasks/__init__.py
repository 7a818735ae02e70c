"""Helpers that run in Python workers, on one Arrow batch or one bounded group at a time.

They import nothing else from the library and are pickled by value with the tasks, so executors do
not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
