"""Daily weather and advertising analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so the
# package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
