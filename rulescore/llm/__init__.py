"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames and column
names in, a DataFrame or a Column out) and the job that applies it to the
tables of a folder.

Python code that runs in tasks is pickled by value, so the workers need not be
able to import this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
