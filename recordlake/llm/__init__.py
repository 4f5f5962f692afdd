"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, operators treat
null text as empty, pass other columns through, and overwrite any column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
