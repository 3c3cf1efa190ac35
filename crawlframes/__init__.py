"""Keyword crawls, link graphs and scaling studies as PySpark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few worker-side helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
