"""Operators that prepare a text corpus for training a language model.

Each takes DataFrames and returns a DataFrame. Documents have ``doc_id`` and ``text``, and pages
have ``page_id``, ``url`` and ``html``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle UDF code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
