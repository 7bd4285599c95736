"""Operators that turn a raw corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Row-wise
operators return every input row with all its columns, and added columns overwrite existing ones of
the same name. Operators that compare rows read only the columns they specify. Empty input produces
empty output. Nothing else in filmlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
