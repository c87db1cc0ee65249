"""Training-corpus preparation on Spark: filtering, deduplication, extraction, tokenising, packing.

Functions of this package that run inside Python workers are shipped by value,
so executors need the third-party libraries but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
