"""NumPy kernels for the few steps that Spark's built-in functions cannot express.

Each operates on a bounded amount of data that Spark has already partitioned or aggregated.
"""

import sys

from pyspark import cloudpickle

# Serialise the kernels with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
