"""Regional epidemic analytics on Spark, from raw counts to classifier comparison."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so the NumPy helpers used in tasks are shipped with the job
# and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
