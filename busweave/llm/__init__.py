"""Operators that prepare text corpora for training language models.

Functions and classes of this package travel to the executors inside the tasks,
so Python workers need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
