"""Text corpus preparation for language model training: extract, filter, deduplicate, encode and shard.

Operators take and return DataFrames. Those that add columns preserve every input row and column, and
overwrite any input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
