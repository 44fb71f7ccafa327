"""Text corpus preparation for language model training: filtering, deduplication, mixing and search.

Document operators read the `doc_id` and `text` columns. Other columns may have any name and pass through
unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
