"""Operators that turn crawled pages and documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. Unless
documented otherwise, an operator returns one row per input row, including duplicates, and appends its
results as new columns. An output column overwrites an input column of the same name. Texts are never
truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
