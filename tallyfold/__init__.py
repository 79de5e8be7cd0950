"""Invoice reporting with subtotals, and table reconciliation, on PySpark.

``functions``  column expressions
``operators``  generic DataFrame transformations with no invoice-specific logic
``sources``    file and table readers, result publishing and table storage
``plans``      batch jobs and queries
``streaming``  jobs that update results incrementally as data arrives
``llm``        training corpus preparation; optional, and not imported by the packages above
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
