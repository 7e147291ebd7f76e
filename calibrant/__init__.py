"""Split conformal prediction on Spark: prepare, split, fit, calibrate, predict and audit."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in tasks by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
