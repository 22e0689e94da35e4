"""Text corpus preparation for language models: search, deduplication, filtering, mixing and tokenization.

The rest of the library does not depend on this package. Its operators take DataFrames, read only
the columns listed in their docstrings, and use NumPy and Arrow on batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
