"""LLM training data preparation: deduplication, decontamination, secret and abuse removal, tokenization and sharding.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* All input rows and columns are returned, plus the operator's output columns, which replace any of the same name.
* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Duplicate rows each get the result that a single copy would get, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
