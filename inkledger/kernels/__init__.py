"""Small NumPy and Arrow routines that run on executors, over bounded-size chunks of data.

They are pickled by value with each task, so executors need NumPy and Arrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
