"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and input column names. Operators that add columns overwrite
existing columns of the same name and preserve the rest. ``queries`` applies each operator to a
directory of tables, and ``stages`` wraps the operators as pipeline filters.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
