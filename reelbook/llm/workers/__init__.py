"""Vectorized code that the corpus operators run in Python workers.

These modules import only other worker code and are pickled by value with each task, so executors
do not need the package installed. Broadcast variables are not serialized that way, so they must
contain only plain data.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
