"""Credit-risk analytics on Spark: loan preparation, model scoring audits and
monitoring, each expressed as DataFrame-in, DataFrame-out operators."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions shipped to Python workers (grouped-map and Arrow batch steps) are
# serialised by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
