"""Corpus preparation for language model training: filtering, mixing, packing and storage.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
