"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors by value, so the package needs to
be installed only where the job starts.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
