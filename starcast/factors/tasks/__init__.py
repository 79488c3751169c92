"""Per-partition linear algebra functions for ``mapInArrow``.

These modules need only NumPy and Arrow and are pickled by value, so executors don't need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
