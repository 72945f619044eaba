"""Operators that prepare text corpora for training language models.

Tasks carry this package's functions with them (they are pickled by value), so
executors need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
