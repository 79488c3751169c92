"""NumPy and Arrow routines that run inside Spark tasks.

These modules are pickled by value with the tasks, so executors don't need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
