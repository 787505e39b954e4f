"""Operators that prepare a corpus of documents for training a language model.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Reporting operators read only the
columns they reference, and operators that return corpus rows preserve every column, so additional columns
can have any name. See `README.md` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
