"""Preparation of text corpora for training language models.

Every operator is a function from DataFrames to a DataFrame; the ``run_*``
functions apply one to the extracts in a folder.  Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so that these need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
