"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Task code is pickled by value, so executors need NumPy, pandas, PyArrow and xxhash but not this package. Code
that runs in tasks must therefore not use any part of the library outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
