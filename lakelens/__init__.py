"""Customer, support-case, search and chat analytics on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
