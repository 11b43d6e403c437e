"""Operators that prepare a text corpus for training a language model.

Unless its docstring says otherwise, an operator takes a DataFrame of documents and returns the same rows with
its result columns added. A result column replaces an input column of the same name; all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
