"""Operators that turn a raw text corpus into training data for language models.

They read the columns ``doc_id``, ``text``, ``lang`` and ``source`` by name. Operators that add
columns overwrite existing columns of the same name; all other operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
