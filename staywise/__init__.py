"""Customer churn analytics and modelling on PySpark.

The numeric label ``churn`` is 1 for a retained customer and 0 for a churned one, so every model
score is a retention probability.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
