"""Trading signals from forum posts and price bars, on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``models`` handles scoring and training,
``sources`` handles I/O, ``streaming`` updates results incrementally, and ``plans`` composes them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
