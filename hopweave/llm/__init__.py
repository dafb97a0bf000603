"""Operators that turn a web crawl into training data for language models.

All operators read ``doc_id BIGINT`` and ``text STRING`` and handle edge cases consistently:

- The output has one row per input row, except for source-level reports. Duplicate rows are
  preserved, a null or duplicate ``doc_id`` is passed through, and empty input yields empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns are ignored, whatever their names, unless listed in ``keep``. Those columns come
  first in the output, except where the operator returns a column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
