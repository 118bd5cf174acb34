"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
