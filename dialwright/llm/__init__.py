"""Training data preparation for language models: extraction, filtering, deduplication, encoding.

Operators read only the columns listed in their docstrings and ignore the rest, so extra input
columns never collide with output columns. Ids are integers. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
