"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Every operator processes the full
text, treats null text as empty and returns an empty result for empty input. Other columns are
ignored or passed through; an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
