"""Link prediction and contact suggestions for large communication graphs, on Spark.

The package is pickled by value with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
