"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames. The functions that
run inside tasks are sent along with the job, so executors need numpy and
pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
