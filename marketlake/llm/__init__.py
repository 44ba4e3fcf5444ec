"""Operators that turn raw documents into training data for language models.

A document table has an integer `doc_id` and a `text` column. Both are nullable, ids need not be
unique, and extra columns are allowed. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
