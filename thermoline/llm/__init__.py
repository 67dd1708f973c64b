"""Operators that prepare a text corpus for training language models.

Nothing else in thermoline depends on this package. It needs pyarrow, pandas, xxhash and tokenizers on the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need thermoline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
