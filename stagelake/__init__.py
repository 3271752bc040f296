"""Turn zipped CSV exports into raw, silver and gold tables with PySpark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and ``sources``
contains readers, writers and the catalog. ``plans``, ``models`` and ``streaming`` combine them into jobs, and
``queries`` runs each job on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
