"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
