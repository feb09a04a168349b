"""Operators that turn a text corpus into training data: deduplication, filters, scans and tokenization.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator processes each text without truncation, treats null text as empty, and returns one output
row per input row with its result columns added. Other columns pass through, but a result column
overwrites any input column of the same name. Empty input produces an empty DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
