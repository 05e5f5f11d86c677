"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with `doc_id` and `text` columns. Operators that return the corpus pass
other columns through, but overwrite any that share a name with a column they add.
Text offsets are zero-based and measured in code points, and span ends are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
