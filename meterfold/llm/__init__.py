"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. See ``documents`` for how all of its operators
handle nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
