"""Operators that turn a raw crawl into training data for language models.

The rest of the library does not depend on this package. `queries` provides a ready-made job for
each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
