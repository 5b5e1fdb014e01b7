"""Customer segmentation on Apache Spark: clean, cluster, compare, explain and score."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need numpy, pandas and pyarrow but not
# an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
