"""LLM training data preparation: filtering, deduplication, search and packing.

Operators expect fixed input column names, such as `doc_id` and `text`. Other columns are ignored
or passed through. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
