"""Operators that turn raw web text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. The operators read no other column, so
extra columns may have any name. Each function documents how it handles nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
