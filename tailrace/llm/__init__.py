"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. They read no other
columns unless documented, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
