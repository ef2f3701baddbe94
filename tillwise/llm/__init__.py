"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, an operator returns one row per
input row and preserves all input columns, overwriting any that share a name with an output column.
Input DataFrames may be evaluated more than once, so they must be deterministic.

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
