"""Operators that prepare text corpora and embeddings for language-model training.

Python workers receive these functions by value, so a cluster needs only the
third-party libraries on its workers, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
