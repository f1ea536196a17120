"""Spark pipelines to fetch, land, validate, load, audit and analyse currency quotes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so they are serialized with each task
# and the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
