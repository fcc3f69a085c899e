"""Text corpus preprocessing for language model training.

Operators take DataFrames with a standard document schema: an integer ``doc_id``, ``text`` and,
where required, ``lang`` and ``source``. All columns are nullable. Extra columns never affect an
operator, regardless of their names. When they are passed through, an output column replaces any
extra column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
