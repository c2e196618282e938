"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Each operator reads only the columns it is
given, so other columns may have any name. Document ids are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
