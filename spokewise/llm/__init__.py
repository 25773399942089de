"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as empty, each input row produces one output row (even with duplicate or null
ids), empty input produces empty output, and extra columns are ignored regardless of their names.
Functions that filter or rewrite a corpus preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
