"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from pyspark import cloudpickle

import visitcast

# Pickle task code and the helpers it references by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(visitcast)
