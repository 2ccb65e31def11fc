"""Operators for preparing language-model training data.

Functions that run inside Spark tasks are sent along with the job, so
executors need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
