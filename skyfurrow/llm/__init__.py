"""Text corpus preparation for language model training: filter, deduplicate, mix, shard, tokenize.

Unless documented otherwise, operators return one row per input row, including duplicates and rows
with null ids, and empty input gives empty output. Input columns are passed through, except that an
output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
