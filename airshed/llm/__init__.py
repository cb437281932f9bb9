"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and tokenising.

Operators take and return DataFrames. Unless documented otherwise, each returns every input row once with its output
columns added. Input columns with the same name are overwritten, and all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
