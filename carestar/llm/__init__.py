"""Operators that prepare text and embedding corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship these modules to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
