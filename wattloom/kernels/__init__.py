"""Python kernels that run on executors: vectorized forest computations and some JSON processing.

Spark assigns rows to forests, and a kernel only processes the bounded batch it receives. Kernels are pickled by
value and shipped with their tasks, so executors need NumPy and PyArrow but not this package. Kernels must
therefore not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
